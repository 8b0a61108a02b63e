"""Profile a raw feed before it is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lead,
    lit,
    regexp_replace,
    struct,
    when,
)

from shelfload.functions.documents import (
    has_fraction,
    is_string,
    get_json_type,
    get_json_field,
    get_json_entries,
)
from shelfload.functions.instants import utc_day
from shelfload.functions.sql import quote_text
from shelfload.operators.latest import get_latest_fetched, get_latest_stored
from shelfload.operators.lookup import lookup_join
from shelfload.operators.normalize import (
    DOCUMENT_COL,
    NOT_AN_OBJECT,
    clean_lines,
    with_column_evaluated_once,
    filter_json_objects,
    validate_lines,
)
from shelfload.operators.running import add_running_sums
from shelfload.sources.tables import SOURCE_KEYS
from shelfload.spec import (
    DOUBLE,
    LONG,
    PRODUCT_CODE,
    PRODUCTS,
    INGESTION_COLUMNS,
    TEXT,
    TEXT_LIST,
    TableSpec,
)
from shelfload.storage import materialize

COMPARED_FIELDS = ("price", "rating_number", "store", "title")


def profile_fields(lines: DataFrame, spec: TableSpec = PRODUCTS) -> DataFrame:
    """Return the line count and first `seq` for each configuration, top-level key and JSON type."""
    entries = filter_json_objects(lines).selectExpr(
        "config_name",
        "seq",
        f"explode({get_json_entries(DOCUMENT_COL)}) AS (field, value)",
    )
    return (
        entries.groupBy(
            "config_name", "field", expr(get_json_type("value")).alias("kind")
        )
        .agg(count("*").alias("line_count"), F.min("seq").alias("first_seq"))
        .withColumn("declared", col("field").isin(spec.names))
    )


def key_drift(lines: DataFrame) -> DataFrame:
    """Detect schema drift: days when a key starts or stops appearing in over half of a configuration's lines.

    Each day is compared with the most recent earlier day that has data for the same configuration.
    """
    day_keys = ["config_name", "fetch_day"]
    # Append a null sentinel key to each line so that a single pass counts both lines and keys.
    json_keys = filter_json_objects(lines.filter("fetched_at IS NOT NULL")).select(
        "config_name",
        utc_day("fetched_at").alias("fetch_day"),
        expr("explode(array_append(json_object_keys(raw), NULL)) AS field"),
    )
    counts = materialize(json_keys.groupBy(*day_keys, "field").count())

    day_window = Window.partitionBy("config_name").orderBy("fetch_day")
    daily_totals = counts.filter("field IS NULL").select(
        *day_keys,
        col("count").alias("lines"),
        lag("fetch_day").over(day_window).alias("previous_day"),
        lead("fetch_day").over(day_window).alias("next_day"),
    )
    # Emit each day's share twice, to compare it with both the previous day and the next day.
    shares = lookup_join(
        counts.filter("field IS NOT NULL"), daily_totals, day_keys
    ).selectExpr(
        "config_name",
        "field",
        "stack(2, fetch_day, previous_day, count / lines, 0D, next_day, fetch_day, 0D, count / lines)"
        " AS (fetch_day, previous_day, line_share, previous_share)",
    )
    return (
        shares.filter("fetch_day IS NOT NULL AND previous_day IS NOT NULL")
        .groupBy(*day_keys, "field", "previous_day")
        .agg(
            F.max("line_share").alias("line_share"),
            F.max("previous_share").alias("previous_share"),
        )
        .filter("(line_share > 0.5) != (previous_share > 0.5)")
        .withColumn("drift", expr("IF(line_share > 0.5, 'appeared', 'vanished')"))
        .select(
            *day_keys, "field", "previous_day", "drift", "line_share", "previous_share"
        )
    )


def cleaning_losses(lines: DataFrame, spec: TableSpec = PRODUCTS) -> DataFrame:
    """Report the values that cleaning drops or alters in valid lines, one row per line and key."""
    valid_lines = validate_lines(lines, spec).filter("reason IS NULL")
    entries = valid_lines.selectExpr(
        "seq",
        "config_name",
        f"explode({get_json_entries(DOCUMENT_COL)}) AS (field, value)",
    )
    field, json_type = col("field"), col("kind")
    typed_entries = with_column_evaluated_once(
        entries.filter(~field.isin(spec.names_of(TEXT))), "kind", get_json_type("value")
    )
    loss = (
        when(~field.isin(spec.names), "key_dropped")
        .when(field.isin(*INGESTION_COLUMNS), "stamp_replaced")
        .when(
            field.isin(spec.names_of(TEXT_LIST)) & ~json_type.isin("array", "null"),
            "list_discarded",
        )
        .when(
            field.isin(spec.names_of(DOUBLE, LONG)) & (json_type == "boolean"),
            "boolean_as_number",
        )
        .when(
            field.isin(spec.names_of(LONG))
            & (json_type == "number")
            & expr(has_fraction("value")),
            "fraction_cut",
        )
    )
    return typed_entries.select(
        "seq", "field", "config_name", loss.alias("loss")
    ).filter("loss IS NOT NULL")


def rejects_by_cause(lines: DataFrame, spec: TableSpec = PRODUCTS) -> DataFrame:
    """Group rejected lines by cause, to show which upstream fix would recover the most lines.

    For a line that is not a JSON object, `cause` classifies the raw text. For an invalid number it is the
    value's JSON type. For string values, `pattern` is the value with each run of digits replaced by '#'.
    """
    value_cases = " ".join(
        f"WHEN {quote_text(f'bad_{name}')} THEN {get_json_field(DOCUMENT_COL, name)}"
        for name in spec.names_of(DOUBLE, LONG)
    )
    rejected = validate_lines(lines, spec).filter("reason IS NOT NULL")
    trimmed = btrim("raw", lit(" \t"))
    cause = (
        when(col("reason") != NOT_AN_OBJECT, expr(get_json_type("value")))
        .when(trimmed == "", "blank")
        .when(trimmed.startswith("<"), "markup")
        .when(~trimmed.startswith("{"), "no_opening_brace")
        .when(~trimmed.endswith("}"), "no_closing_brace")
        .otherwise("malformed_inside")
    )
    pattern = when(
        expr(is_string("value")),
        regexp_replace(col("value").cast("string"), "[0-9]+", "#"),
    )
    return (
        rejected.withColumn("value", expr(f"CASE reason {value_cases} END"))
        .groupBy("reason", cause.alias("cause"), pattern.alias("pattern"))
        .agg(
            count("*").alias("line_count"),
            count_distinct("config_name").alias("config_count"),
            F.min("seq").alias("first_seq"),
        )
    )


def bad_stretches(lines: DataFrame, min_lines: int = 10) -> DataFrame:
    """Find ranges of at least `min_lines` consecutive invalid lines per source, so they can be refetched."""
    validated = materialize(validate_lines(lines).select(*SOURCE_KEYS, "seq", "reason"))
    # Gaps and islands: the running count of valid lines is constant across consecutive invalid lines.
    running_counts = add_running_sums(
        validated, SOURCE_KEYS, "seq", {"valid_so_far": "int(reason IS NULL)"}
    )
    return (
        running_counts.filter("reason IS NOT NULL")
        .groupBy(*SOURCE_KEYS, "valid_so_far")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            count("*").alias("line_count"),
            count_if(col("reason") == NOT_AN_OBJECT).alias("not_object_lines"),
        )
        .filter(col("line_count") >= min_lines)
        .drop("valid_so_far")
    )


def compare_with_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Diff the feed against the catalog on `COMPARED_FIELDS`, marking each product new, changed, same or missing."""
    cleaned = clean_lines(
        lines, keep=("seq", "fetched_at"), fields=(PRODUCT_CODE, *COMPARED_FIELDS)
    )
    new = get_latest_fetched(cleaned).select(
        PRODUCT_CODE, "seq", struct(*COMPARED_FIELDS).alias("new")
    )
    old = get_latest_stored(catalog, *COMPARED_FIELDS).select(
        PRODUCT_CODE, struct(*COMPARED_FIELDS).alias("old")
    )
    changed_fields_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in COMPARED_FIELDS
    )
    change_kind_sql = """CASE
        WHEN old IS NULL THEN 'new'
        WHEN new IS NULL THEN 'missing'
        WHEN old = new THEN 'same'
        ELSE 'changed'
    END"""
    return old.join(new, PRODUCT_CODE, "full").selectExpr(
        PRODUCT_CODE,
        f"{change_kind_sql} AS change_kind",
        f"IF(old != new, concat_ws(',', {changed_fields_sql}), NULL) AS changed_fields",
        "seq",
    )
