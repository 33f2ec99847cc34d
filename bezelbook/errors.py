"""Reasons for which a job refuses to start. A bad book or batch is reported, not raised."""


class JobError(Exception):
    """The job's inputs or settings do not allow it to run."""


class MissingColumnsError(JobError, ValueError):
    """Inputs lack columns that a job needs. `missing` lists them by input."""

    def __init__(self, missing: dict[str, list[str]]):
        self.missing = missing
        details = "; ".join(
            f"{name}: {', '.join(columns)}" for name, columns in missing.items()
        )
        super().__init__(f"missing required columns in {details}")


class MissingSettingsError(JobError):
    """The environment or the session lacks settings."""


class EmptyMasterError(JobError):
    """The database has no styles, or no side tables, for the client."""


class NoBooksError(JobError):
    """A job was started without any books to work on."""


class NoOutputError(JobError):
    """A folder holds no finished run to read."""


class OutputConflictError(JobError):
    """The output folder is in use by another job."""
