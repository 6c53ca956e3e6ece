"""Merkle trees over the paragraphs and sections of a text, with built-in functions only.

A paragraph is a line of the text. Paragraph hashes are hashed into sections, and those into the
root, so two roots are equal just when the texts are. Comparing two trees descends only into the
sections that differ and names the paragraphs that were edited.

A section ends after a blank line and before a Markdown heading. So that unstructured text gets
sections too, one also ends after every paragraph whose hash begins with 0 or 1. All these bounds
follow the content, so inserting a paragraph changes its own section and no other.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapledger.llm.arrays import let, runs
from tapledger.operators.combine import null_safe_join


def _digest(level: str, content: Column) -> Column:
    """The level is hashed along, so that no text can pass for a list of hashes."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _paragraph_node(line: Column, number: Column) -> Column:
    return F.struct(
        _digest("paragraph", line).alias("hash"),
        number.alias("number"),
        (F.length(line) + 1).alias("chars"),
        line.startswith("#").alias("heading"),
        (F.btrim(line, F.lit(" \t\r")) == "").alias("blank"),
    )


def _section_node(paragraphs: Column, number: Column) -> Column:
    leaves = F.transform(paragraphs, lambda leaf: leaf.dropFields("heading", "blank"))
    return F.struct(
        _digest("section", F.array_join(paragraphs["hash"], "")).alias("hash"),
        number.alias("number"),
        leaves.alias("paragraphs"),
    )


def _is_section_boundary(before: Column, after: Column) -> Column:
    return before["blank"] | after["heading"] | (before["hash"] < "2")


def merkle_tree(text: Column) -> Column:
    """The tree of a text: its ``root``, its ``chars`` and its ``sections`` of ``paragraphs``.

    Every node has a ``hash`` (SHA-256, in hex) and a ``number``, counted from 0 through the text. A
    paragraph's ``chars`` include its line break. Null has the tree of the empty text, which is one
    empty paragraph.
    """

    def grow(whole: Column) -> Column:
        paragraphs = F.transform(F.split(whole, "\n"), _paragraph_node)
        return let(
            F.transform(runs(paragraphs, _is_section_boundary), _section_node),
            lambda sections: F.struct(
                _digest("root", F.array_join(sections["hash"], "")).alias("root"),
                (F.length(whole).cast("long") + 1).alias("chars"),
                sections.alias("sections"),
            ),
        )

    return let(F.coalesce(text.cast("string"), F.lit("")), grow)


def _diff_nodes(old: Column, new: Column) -> Column:
    """The nodes left over when those of equal hash are paired off, as ``removed`` and ``added``."""

    def tagged(nodes: Column, is_new: bool) -> Column:
        return F.transform(
            nodes,
            lambda node: F.struct(
                node["hash"].alias("hash"),
                F.lit(is_new).alias("is_new"),
                node.alias("node"),
            ),
        )

    def surplus(equals: Column) -> Column:
        return let(
            F.size(F.filter(equals, lambda entry: ~entry["is_new"])),
            lambda olds: F.filter(
                equals,
                lambda entry, at: F.when(entry["is_new"], at >= 2 * olds).otherwise(
                    at >= F.size(equals) - olds
                ),
            ),
        )

    by_hash = F.sort_array(F.concat(tagged(old, False), tagged(new, True)))
    groups = runs(by_hash, lambda before, after: before["hash"] != after["hash"])
    return let(
        F.flatten(F.transform(groups, surplus)),
        lambda left: F.struct(
            F.filter(left, lambda entry: ~entry["is_new"])["node"].alias("removed"),
            F.filter(left, lambda entry: entry["is_new"])["node"].alias("added"),
        ),
    )


def compare_trees(old: Column, new: Column) -> Column:
    """Where two trees differ, and how alike their texts are.

    Gives ``equal``, ``likeness`` and the sorted numbers of the ``removed_sections`` and
    ``removed_paragraphs`` of the old text and the ``added_sections`` and ``added_paragraphs`` of
    the new one. A changed paragraph is both removed and added. A node that only moved is neither,
    but the node above it differs. Likeness is the share of characters in paragraphs that both texts
    have; it is 1 for equal texts only.
    """
    equal = old["root"] == new["root"]

    def branches(tree: Column) -> Column:
        return F.when(equal, F.array()).otherwise(tree["sections"])

    def report(sections: Column, paragraphs: Column) -> Column:
        edits = F.concat(paragraphs["removed"], paragraphs["added"])["chars"]
        edited = F.aggregate(
            edits, F.lit(0).cast("long"), lambda total, chars: total + chars
        )
        chars = old["chars"] + new["chars"]
        return F.struct(
            equal.alias("equal"),
            F.when(equal, 1.0)
            .otherwise((chars - edited) / (chars + 1))
            .alias("likeness"),
            *[
                F.sort_array(nodes[change]["number"]).alias(f"{change}_{level}")
                for level, nodes in (("sections", sections), ("paragraphs", paragraphs))
                for change in ("removed", "added")
            ],
        )

    def descend(sections: Column) -> Column:
        leaves = [
            F.flatten(sections[change]["paragraphs"]) for change in ("removed", "added")
        ]
        return let(
            _diff_nodes(*leaves), lambda paragraphs: report(sections, paragraphs)
        )

    return let(_diff_nodes(branches(old), branches(new)), descend)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """One row per input row, repeats included: ``doc_id``, its ``tree`` and its ``fingerprint``."""
    trees = docs.select("doc_id", merkle_tree(F.col("text")).alias("tree"))
    return trees.withColumn("fingerprint", F.col("tree.root"))


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two stored results of :func:`fingerprint_documents`, without needing the texts.

    Returns ``doc_id`` and the fields of :func:`compare_trees`, once for each id. An id that one
    side lacks is compared with the empty text. Of several trees under one id, that with the
    smallest root stands for it.
    """

    def one_per_id(trees: DataFrame, name: str) -> DataFrame:
        return trees.groupBy("doc_id").agg(F.min_by("tree", "tree.root").alias(name))

    before = one_per_id(old, "old")
    after = one_per_id(new, "new")
    both = null_safe_join(
        before, after.withColumn("new_id", F.col("doc_id")), ["doc_id"], "full"
    )
    filled = both.select(
        F.coalesce("doc_id", "new_id").alias("doc_id"),
        *[
            F.coalesce(side, merkle_tree(F.lit(""))).alias(side)
            for side in ("old", "new")
        ],
    )
    return filled.select(
        "doc_id", F.inline(F.array(compare_trees(F.col("old"), F.col("new"))))
    )
