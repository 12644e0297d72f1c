"""Custom exceptions raised by the library."""


class InputError(ValueError):
    """An input is missing, lacks a required column or contains invalid data."""


class SettingsError(ValueError):
    """The Spark session or a settings file is misconfigured for a job."""
