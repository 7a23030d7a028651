"""Exceptions that jobs raise instead of publishing an incorrect or empty result."""


class JobError(Exception):
    """Base class for errors that prevent a job from processing its input."""


class MissingInputError(JobError):
    """A table, a store, or a saved model's config or weights could not be found."""


class MissingColumnsError(JobError):
    """A table is missing required columns."""


class NoFilmsError(JobError):
    """No films remain to publish or train on."""


class NoUsableModelError(JobError):
    """No usable model is available for forecasting."""


class NoTrialsError(JobError):
    """A hyperparameter search has no trials to continue or select from."""


class ConcurrentCommitError(JobError):
    """Another job committed to the same table first."""
