"""Expressions that normalise a fund's tax id into the key used to store its reports."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, lpad, replace, when

from fundflow.functions.columns import ColumnOrName, as_column, matches

KEY_WIDTH = 14
# Separators in a tax id formatted as NN.NNN.NNN/NNNN-NN.
TAX_ID_PUNCTUATION = "./-"


def strip_tax_id(tax_id: ColumnOrName) -> Column:
    """Remove punctuation from a tax id, without trimming or validating it."""
    stripped = as_column(tax_id)
    # replace operates on the encoded bytes, so three calls are faster than one translate.
    for separator in TAX_ID_PUNCTUATION:
        stripped = replace(stripped, lit(separator))
    return stripped


def pad_key(key: ColumnOrName) -> Column:
    """Left-pad the key with zeros to 14 characters. Longer keys are never truncated."""
    key = as_column(key)
    return when(length(key) < KEY_WIDTH, lpad(key, KEY_WIDTH, "0")).otherwise(key)


def fund_key(tax_id: ColumnOrName = "cnpj_fundo", *, pad: bool = True) -> Column:
    """Derive the fund key from a tax id. Without padding, an id missing its leading zero is a different fund."""
    stripped = strip_tax_id(tax_id)
    return pad_key(stripped) if pad else stripped


def is_well_formed(key: ColumnOrName) -> Column:
    """Check whether the key is exactly 14 ASCII digits."""
    return matches(key, f"[0-9]{{{KEY_WIDTH}}}")


def restore_leading_zeros(text: ColumnOrName) -> Column:
    """Restore the leading zeros of a key that was written as a number. Other strings are unchanged."""
    return when(matches(text, "[0-9]+"), pad_key(text)).otherwise(as_column(text))


def key_from_number(number: ColumnOrName) -> Column:
    """Convert a numeric column to a key. Casting to long first avoids scientific notation for doubles."""
    return pad_key(as_column(number).cast("long").cast("string"))
