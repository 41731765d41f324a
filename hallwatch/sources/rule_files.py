"""CSV rule files: read and write the alert job's live file, and parse proposed files from raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.functions.bands import BOUND_COLUMNS

# The fields of a rule line, in file order. The first one is named `id` in the CSV header.
RULE_COLUMNS = ("rule_id", *BOUND_COLUMNS, "code", "message")

# Six integer or empty fields, followed by a quoted or unquoted message. Possessive quantifiers avoid
# backtracking and stack overflows on long messages.
_RULE_LINE_PATTERN = r'\A(?:(?:-?[0-9]{1,18})?,){6}(?:[^,"]*+|"(?:[^"]++|"")*+")\z'

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_LIVE_RULE_SCHEMA = ", ".join(
    [
        "id BIGINT",
        *(f"{bound} DOUBLE" for bound in BOUND_COLUMNS),
        "code BIGINT",
        "message STRING",
    ]
)


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the live rule file. Bounds may be fractional.

    Fails fast on a mismatched header or malformed line, since continuing would silently miss alerts.
    """
    # Use a null marker that appears in no file, so an empty field is null while a quoted "" stays an empty string.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        nullValue="\0",
    )
    return reader.schema(_LIVE_RULE_SCHEMA).csv(path).withColumnRenamed("id", "rule_id")


def write_rule_file(rules_df: DataFrame, path: str) -> str:
    """Write the rules in the CSV format that `read_rule_file` expects, and return `path`."""
    rules_df.select(*RULE_COLUMNS).withColumnRenamed("rule_id", "id").write.options(
        **_CSV_OPTIONS
    ).csv(path)
    return path


def parse_rule_lines(lines_df: DataFrame) -> DataFrame:
    """Validate and parse each line of the proposed rule files independently, adding `accepted` and `RULE_COLUMNS`.

    Headers (line 1) and blank lines are dropped. Rejected lines have null in every rule column.
    """
    text = F.regexp_replace("line_text", r"\r\z", "")
    validated_df = (
        lines_df.filter("line_no <> 1 AND line_text NOT IN ('', '\r')")
        .withColumn(
            "_cells",
            F.explode(
                F.array(
                    F.when(
                        text.rlike(_RULE_LINE_PATTERN),
                        F.split(text, ",", len(RULE_COLUMNS)),
                    )
                )
            ),
        )
        .withColumn("accepted", F.isnotnull("_cells"))
    )
    *numeric_cols, raw_message = (
        F.col("_cells")[index] for index in range(len(RULE_COLUMNS))
    )
    unquoted = F.replace(
        raw_message.substr(F.lit(2), F.length(raw_message) - 2), F.lit('""'), F.lit('"')
    )
    message = F.nullif(
        F.when(raw_message.startswith('"'), unquoted).otherwise(raw_message), F.lit("")
    )
    parsed_cols = [*(col.try_cast("bigint") for col in numeric_cols), message]
    return validated_df.withColumns(
        dict(zip(RULE_COLUMNS, parsed_cols, strict=True))
    ).drop("_cells")


def parse_accepted_rules(lines_df: DataFrame) -> DataFrame:
    """Return the accepted lines of the proposed rule files as typed rules, with `file_id` and `line_no`."""
    return (
        parse_rule_lines(lines_df)
        .filter("accepted")
        .select("file_id", "line_no", *RULE_COLUMNS)
    )
