"""User-facing exceptions raised by jobs."""


class StaycastError(Exception):
    """Base class for fatal job errors. The message explains how to resolve the problem."""


class SourceTableError(StaycastError):
    """An input table or one of its required columns is missing."""


class MissingStageError(StaycastError):
    """The output of a required upstream stage is missing."""

    def __init__(self, message: str, stage: str):
        super().__init__(f"{message}; run the stage '{stage}' first")
        self.stage = stage


class StaleCountsError(StaycastError):
    """The stored counts were computed for a different cohort."""


class StaleTrialsError(StaycastError):
    """The stored trials cannot be resumed because they used a different search, rows or labels."""


class DisclosureError(StaycastError):
    """A directory intended for export from the site contains an identifier."""


class TooLargeError(StaycastError):
    """A table that must fit in memory, such as a vocabulary, exceeds its size limit."""
