"""Exceptions raised by the library."""


class DataValidationError(ValueError):
    """A table offered for cleaning lacks required columns."""

    def __init__(self, missing):
        self.missing = list(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


class NotFittedError(RuntimeError):
    """An encoder or model was used before it was fitted."""


class BundleNotFoundError(FileNotFoundError):
    """No saved model bundle exists at the given location."""


class BundleCorruptError(RuntimeError):
    """A saved model bundle exists but cannot be read back consistently."""
