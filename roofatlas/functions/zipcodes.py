"""ZIP code helpers. Codes are always strings, because a numeric type would drop the leading zeros that identify the region."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import greatest, length, lit, lpad, substring

ZIP_LENGTH = 5
REGIONS = tuple("0123456789")


def pad_zip(zipcode: Column | str = "zcta5ce10") -> Column:
    """Left-pad a ZIP code with zeros to five digits. Longer codes are not truncated."""
    return lpad(zipcode, greatest(length(zipcode), lit(ZIP_LENGTH)), lit("0"))


def zip_prefix(n_digits: int, zipcode: Column | str = "zcta5ce10") -> Column:
    return substring(pad_zip(zipcode), 1, n_digits)


def zip_region(zipcode: Column | str = "zcta5ce10") -> Column:
    return zip_prefix(1, zipcode)


def has_zip_prefix(
    prefixes: Sequence[str], zipcode: Column | str = "zcta5ce10"
) -> Column:
    padded = pad_zip(zipcode)
    return reduce(
        or_, (padded.startswith(str(prefix)) for prefix in prefixes), lit(False)
    )
