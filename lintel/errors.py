"""Exceptions for expected job failures."""


class LintelError(Exception):
    """Base exception that lets a scheduler distinguish expected failures from crashes."""


class ConfigurationError(LintelError):
    """A required setting is missing, or the job's directories are inconsistent with each other."""


class ParameterError(LintelError, ValueError):
    """A job parameter is invalid, such as a series key with too few positions."""


class MissingInputError(LintelError):
    """A required table, vintage, release or usable API response is missing."""


class SchemaError(LintelError):
    """An input table is missing a column, or a column has the wrong data type."""


class DataQualityError(LintelError):
    """Invalid data was found in strict mode, or an output file failed read-back verification."""


class SizeLimitError(LintelError):
    """A result exceeds the size limit of its file format."""
