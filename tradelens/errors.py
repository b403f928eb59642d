"""Errors raised by strict validation."""


class ValidationError(ValueError):
    """A strict check found input that the job refuses to process.

    ``check`` names the failed check and ``details`` carries what was found
    (missing column names, offending values or per-column counts).
    """

    def __init__(self, check: str, message: str, details=None):
        super().__init__(f"{check}: {message}")
        self.check = check
        self.details = details
