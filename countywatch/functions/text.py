"""Column expressions for the feeds' text fields.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM. Each takes a column name or Column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's str.strip() removes Unicode white space at both ends; Spark's trim()
# removes only spaces, so tabs would survive. (?U) makes \s Unicode-aware.
_EDGE_WHITE_SPACE = r"(?U)^\s+|\s+$"
_RUNS_OF_WHITE_SPACE = r"(?U)\s+"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove white space at both ends; null stays null."""
    return F.regexp_replace(col_of(c), _EDGE_WHITE_SPACE, "")


def squeeze(c: str | Column) -> Column:
    """Collapse every run of white space to one space and strip the ends."""
    return strip(F.regexp_replace(col_of(c), _RUNS_OF_WHITE_SPACE, " "))


def county_key(c: str | Column, drop_words: tuple[str, ...] = ("county",)) -> Column:
    """Matching key of a county name.

    Strip, lower-case, remove every occurrence of each word in ``drop_words``
    and strip again: '  Marlow County' -> 'marlow', 'Harbor City' ->
    'harbor city'. Passing ``drop_words=("county", "city")`` merges a city
    with the county of the same name.
    """
    out = F.lower(strip(c))
    for word in drop_words:
        out = F.replace(out, F.lit(word), F.lit(""))
    return strip(out)


def jurisdiction_name(c: str | Column, word: str = "County") -> Column:
    """Display name of a wage-sheet column: 'Harbor County' -> 'Harbor'."""
    return strip(F.replace(col_of(c), F.lit(word), F.lit("")))


def leading_year(c: str | Column) -> Column:
    """The integer of the first four characters when all are ASCII digits."""
    return F.regexp_substr(col_of(c), F.lit("^[0-9]{4}")).cast("int")


def leading_date(c: str | Column) -> Column:
    """The calendar date that the first ten characters spell as YYYY-MM-DD.

    Null when they do not form a valid date. Year 0000 does not exist in the
    proleptic Gregorian calendar used by Python and ISO dates, so it is
    rejected even though Spark's parser would accept it.
    """
    head = F.substring(col_of(c), 1, 10)
    well_formed = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (F.substring(head, 1, 4) != "0000")
    return F.when(well_formed, F.try_to_date(head, "yyyy-MM-dd"))


def split_parts(c: str | Column, delimiter: str = ",") -> Column:
    """Array of the parts of a delimited text, delimiter taken literally."""
    return F.split(col_of(c), r"\Q" + delimiter + r"\E")


def part(parts: Column, index: int) -> Column:
    """The 0-based ``index``-th element of an array, null when missing."""
    return F.get(parts, F.lit(index))


def clean_zip(third_part: str | Column) -> Column:
    """ZIP as an integer; anything unparseable becomes 0.

    The text is stripped and cut before its first '-'. When the rest is ASCII
    digits, optionally followed by '.' and digits, the whole part is the ZIP
    ('30612-1234' -> 30612, '30612.0' -> 30612, '08033' -> 8033); otherwise
    0, as for 'none', '3O612', a missing part or null. Leading zeros are lost.
    """
    head = F.substring_index(strip(third_part), "-", 1)
    whole = F.substring_index(head, ".", 1)
    parsed = F.when(head.rlike(r"^[0-9]+(\.[0-9]+)?\z"), whole.try_cast("int"))
    return F.coalesce(parsed, F.lit(0))


def facility_key(id_col: str | Column, name_col: str | Column, separator: str = " - ") -> Column:
    """'<id> - <name>' with a missing part written as 'nan', so never null."""
    return F.concat(F.coalesce(col_of(id_col).cast("string"), F.lit("nan")),
                    F.lit(separator),
                    F.coalesce(col_of(name_col).cast("string"), F.lit("nan")))


def documents_text(c: str | Column) -> Column:
    """Compact JSON text of a nested document object; '{}' when its url is null."""
    doc = col_of(c)
    return F.when(doc.isNotNull(), F.to_json(doc))


def grouped_int(c: str | Column, strict: bool = True) -> Column:
    """Integer from text with thousands separators: ' 55,389' -> 55389.

    Null stays null. With ``strict`` other junk raises an error at run time
    (independently of ANSI mode); otherwise it becomes null.
    """
    cleaned = strip(F.replace(col_of(c), F.lit(","), F.lit("")))
    parsed = cleaned.try_cast("int")
    if not strict:
        return parsed
    return F.when(cleaned.isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("not an integer: "), cleaned)).cast("int")))


def state_flag(c: str | Column, outside_marker: str, state_code: str) -> Column:
    """'N/A' for names containing the out-of-state marker (case-sensitive), else the state."""
    return F.when(col_of(c).contains(outside_marker), F.lit("N/A")).otherwise(F.lit(state_code))


def action_code(c: str | Column) -> Column:
    """Text before the first ' - ' of an action description, stripped."""
    return strip(F.substring_index(col_of(c), " - ", 1))


def site_key(address: str | Column, zip_code: str | Column) -> Column:
    """Normalised street address plus ZIP; null when either is unusable."""
    addr = squeeze(F.lower(col_of(address)))
    z = col_of(zip_code)
    return F.when(addr.isNotNull() & (z != 0), F.concat_ws("|", addr, z.cast("string")))
