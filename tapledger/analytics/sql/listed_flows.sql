-- uses: od_matrix
SELECT * FROM od_matrix
WHERE origin IN (SELECT shelter_name_var FROM shelter_corridors)
  AND destination IN (SELECT shelter_name_var FROM shelter_corridors)
