"""Exceptions raised for invalid job input."""


class InputError(ValueError):
    """The input is empty, is missing a required column, or is otherwise invalid for the job."""


class NoForkliftError(InputError):
    """The input contains no forklift data, so there is nothing to clean, label or report."""


class MissingClassError(InputError):
    """The training rows do not include both carrying and not-carrying samples."""


class IncompleteCommitError(InputError):
    """A job was interrupted while replacing a folder's files, leaving a mix of old and new files."""
