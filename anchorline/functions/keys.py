"""Resolution of raw user keys to numeric user ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of the source prefix ("PERSONAS_", "EMPRESAS_", ...) that is skipped
# without being checked; the user number starts at the next character.
KEY_PREFIX_LENGTH = 9

# A user number is an optionally signed run of digits with blanks around it.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def user_id_from_text(text: Column) -> Column:
    """Integer written in ``text`` with blanks around it ignored, else NULL.

    NULL as well when the value overflows 64 bits (``try_cast``).
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def user_id_from_key(key: Column) -> Column:
    """User number named by a raw ``user_key``: the integer after the prefix.

    The prefix is never checked, so ``PERSONAS_12``, ``personas_12`` and
    ``EMPRESAS_0012`` all name user 12.
    """
    return user_id_from_text(F.substring(key, KEY_PREFIX_LENGTH + 1, 1 << 20))
