"""Strict decoding of JSON payload bytes into a VARIANT, and JSON type tests.

The feed must be read the way a strict JSON reader would: UTF-8 without a byte
order mark, exactly one JSON value surrounded only by white space, repeated keys
resolved to the last one, and the non-finite literals NaN, Infinity and
-Infinity accepted as numbers. Spark's JSON-to-VARIANT parser is close to this
but ignores text after the first value and refuses non-finite literals, so the
payload is adjusted before parsing:

* the text is wrapped as ``[<text>,<hash>]`` where ``hash`` is the xxhash64 of
  the text; the parse is accepted only when element 1 equals that hash, so any
  trailing text (which would either break the array or shift the hash) fails;
* a non-finite literal outside any string is replaced by ``0.5``, a fractional
  number that every field rule treats exactly as it treats a non-finite one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A bare NaN, Infinity or -Infinity token followed by an even number of quotes,
# i.e. standing outside any JSON string.
NON_FINITE_TOKEN = (
    r'(?<![\w.+-])(?:NaN|-?Infinity)(?![\w.])'
    r'(?=(?:[^"\\]++|\\.)*+(?:"(?:[^"\\]++|\\.)*+"(?:[^"\\]++|\\.)*+)*+\z)'
)
NON_FINITE_STAND_IN = "0.5"

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def use_last_key_wins(spark: SparkSession) -> None:
    """Make the session's JSON-to-VARIANT parser keep the last of repeated keys.

    The setting is read whenever a plan holding the parser is analysed, and
    Spark re-analyses plans when it combines them (unions, self-joins), so it
    must stay on for the whole session rather than only while one DataFrame
    is built. It only changes how payloads with repeated keys parse (they
    parse, last key winning, instead of failing).
    """
    if spark.conf.get(DUPLICATE_KEYS_CONF, "false") != "true":
        spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def utf8_text(value: Column) -> Column:
    """Payload bytes as text, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def finite_text(text: Column) -> Column:
    """The text with non-finite literals outside strings replaced by a stand-in."""
    has_token = text.contains("NaN") | text.contains("Infinity")
    return F.when(
        has_token, F.regexp_replace(text, NON_FINITE_TOKEN, NON_FINITE_STAND_IN)
    ).otherwise(text)


def with_fields(df: DataFrame, *names: str, value: str = "value", document: str | None = None) -> DataFrame:
    """Parse the payload bytes of column ``value`` strictly as one JSON document.

    Adds ``_text`` (null when the bytes are not UTF-8), ``_whole`` (is the text
    exactly one JSON value?) and ``_fields``: the top-level members ``names`` of an
    object as VARIANTs, null where a key is absent. ``_fields`` itself is null
    when the document is no object. With ``document``, the whole document is added
    under that name.

    All members are taken in one step, because looking up an absent key by
    itself costs far more than one that is there. Built in separate projections
    so that every intermediate result is computed once per row. Needs
    ``use_last_key_wins`` on the session.
    """
    texted = df.withColumn("_text", utf8_text(F.col(value)))
    sealed = texted.withColumns({
        "_seal": F.xxhash64("_text"),
        "_wrapped": F.try_parse_json(F.concat(
            F.lit("["), finite_text(F.col("_text")), F.lit(","),
            F.xxhash64("_text").cast("string"), F.lit("]"),
        )),
    }).withColumn("_whole", F.coalesce(F.try_variant_get("_wrapped", "$[1]", "bigint") == F.col("_seal"), F.lit(False)))
    members = f"struct<{', '.join(f'{name}: variant' for name in names)}>"
    found = {"_fields": F.when(F.col("_whole"), F.try_variant_get("_wrapped", "$[0]", members))}
    if document:
        found[document] = F.when(F.col("_whole"), F.variant_get("_wrapped", "$[0]", "variant"))
    return sealed.withColumns(found).drop("_seal", "_wrapped")


def may_hold_number(value: Column, name: str, numbers: list[int]) -> Column:
    """Can the top-level member ``name`` of a payload be one of ``numbers``, as a JSON integer or as digits in a string?

    A look at the text alone, which spares other payloads the parse: no is
    certain, yes isn't. Text with a backslash may spell anything in escapes.
    """
    text = value.cast("string")
    listed = "|".join(map(str, numbers))
    return text.contains("\\") | text.rlike(rf'"{name}"[ \t\r\n]*:[ \t\r\n]*"?-?0*(?:{listed})(?![0-9])')


def json_kind(v: Column) -> Column:
    """JSON type of a VARIANT: OBJECT..., ARRAY..., STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN or VOID (JSON null). Null when the VARIANT itself is null."""
    return F.schema_of_variant(v)


def is_json_integer(kind: Column) -> Column:
    """True for a JSON number written without fraction or exponent.

    Integers within 64 bits parse as BIGINT. Longer ones parse as DECIMAL(p,0)
    with p of 19 or more (a type name of at least 13 characters); a fractional
    literal such as 3.0 also yields scale 0 but always with far fewer digits.
    """
    long_decimal = kind.startswith("DECIMAL(") & kind.endswith(",0)") & (F.length(kind) >= 13)
    return (kind == "BIGINT") | long_decimal


def written_as_integer(text: Column, name: str) -> Column:
    """Is the top-level member ``name`` of the payload text written in digits alone, however many?"""
    number = F.from_json(text, f"{name} string")[name]
    return F.coalesce(number.rlike(r"\A-?[0-9]+\z"), F.lit(False))


def is_json_number(kind: Column) -> Column:
    return (kind == "BIGINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT")
