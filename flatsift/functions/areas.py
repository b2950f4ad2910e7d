"""Floor area extraction from listing titles and descriptions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    raise_error,
    regexp_extract,
    translate,
    trim,
    when,
)

from flatsift.functions.numbers import parse_number
from flatsift.functions.text import replace_nbsp

# These patterns capture the number before "m²" or "m2". Each comment shows a simplified equivalent. Possessive
# quantifiers and look-behinds keep matching linear; backtracking over a long run of digits would stall a task for hours.

# In a title: two or more digits with an optional thousands group, which must not be the 1 of "3+1".
#   (([^+]\d+\s)?\d\d+([.,]?\d*)?)\s*m[²2]
TITLE_AREA_PATTERN = r"(?i)(?!(?<=\d)\d)(([^+]\d++\s)?\d\d++[.,]?+\d*+)\s*+m[²2]"
# In a description: two or more digits, which skips cellars and balconies.
#   (\d\d+[.,]?\d*)\s*m[²2]
MAIN_AREA_PATTERN = r"(?i)(\d(?<!\d\d)\d++[.,]?+\d*+)\s*+m[²2]"
# In a description: the first area of any size.
#   (\d+[.,]?\d*)\s*m[²2]
FIRST_AREA_PATTERN = r"(?i)(\d(?<!\d\d)\d*+[.,]?+\d*+)\s*+m[²2]"


def extract_area_text(text: Column, pattern: str) -> Column:
    """Extract the first area in `text`, removing spaces and converting a decimal comma to a point; '' if none."""
    area_text = regexp_extract(trim(replace_nbsp(text)), pattern, 1)
    return translate(area_text, ", ", ".")


def parse_area_value(area_text: Column, strict: bool = False) -> Column:
    """Parse the result of `extract_area_text` without rounding. Malformed numbers yield null, or raise if `strict`."""
    value = parse_number(area_text)
    if not strict:
        return value
    parse_error = raise_error(concat(lit("unreadable floor area: "), area_text))
    return when((area_text != "") & value.isNull(), parse_error).otherwise(value)
