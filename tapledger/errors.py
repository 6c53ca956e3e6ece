"""Errors that stop a job before it changes any output."""


class InputError(ValueError):
    """An input is missing, lacks a column or holds a value that must not be guessed at."""


class ConfigurationError(RuntimeError):
    """The session or the environment lacks a setting that the job needs."""
