"""Exceptions treated as a failure of a single table, view or statement rather than as a bug in the job."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (PySparkException, Py4JJavaError, OSError)


def summary(error: Exception) -> str:
    """Return the first line of the error message, without the JVM stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
