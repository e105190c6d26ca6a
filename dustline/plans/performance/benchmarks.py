"""Import and parse load test CSV files, and compute benchmark curves from them."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    get,
    lit,
    nullif,
    row_number,
    size,
    split,
    struct,
    trim,
    try_divide,
    when,
)

from dustline.functions.columns import all_not_null, with_column_no_pushdown
from dustline.functions.numbers import parse_decimal, parse_int
from dustline.operators.groups import join_summary, with_group_aggregates
from dustline.plans.performance.runs import MIN_THROUGHPUT_RATIO
from dustline.session import save_partitioned
from dustline.sources.schemas import TABLE_SCHEMAS
from dustline.sources.stores import append_once, new_label, read_appended
from dustline.sources.tables import read_numbered_lines, read_table

# The fields of a result line, in order. Newer files append the run ID; a failed test writes seven fields.
LOAD_COLUMNS = ("n_sensors", "msg_p_s")
FAULT_RATE_COLUMNS = ("p_extra", "p_missing", "p_wrong")
METRIC_COLUMNS = ("avg_ips", "avg_ops", "avg_batch_duration")
SETTING_COLUMNS = (*LOAD_COLUMNS, *FAULT_RATE_COLUMNS)
BENCHMARK_COLUMNS = (*SETTING_COLUMNS, *METRIC_COLUMNS)
FAILED_TEST_FIELD_COUNT = 7


def import_benchmark_files(
    spark: SparkSession, files: str, suite: str, table: str
) -> None:
    """Append the lines of benchmark CSV files to a ``benchmark_lines`` table, skipping files already imported."""
    imported_files = (
        read_appended(spark, table, TABLE_SCHEMAS["benchmark_lines"])
        .select("file_name")
        .distinct()
    )
    new_lines = join_summary(
        read_numbered_lines(spark, files), imported_files, ["file_name"], "left_anti"
    )
    append_once(new_lines.withColumn("suite", lit(suite)), table, new_label())


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``status`` (blank, header, failed, result or invalid) and parse results into typed columns."""
    raw_fields = col("texts")
    field_count = size("texts")
    numeric_fields = [
        (parse_int if name in LOAD_COLUMNS else parse_decimal)(
            get(raw_fields, index)
        ).alias(name)
        for index, name in enumerate(BENCHMARK_COLUMNS)
    ]
    run_id = nullif(trim(get(raw_fields, len(BENCHMARK_COLUMNS))), lit("")).alias(
        "run_id"
    )
    typed_lines = with_column_no_pushdown(
        lines.withColumn("texts", split("line_text", ",")),
        "typed",
        struct(*numeric_fields, run_id),
    )

    is_result = (field_count <= len(BENCHMARK_COLUMNS) + 1) & all_not_null(
        *(f"typed.{name}" for name in BENCHMARK_COLUMNS)
    )
    status = (
        when(trim("line_text") == "", "blank")
        .when(trim(raw_fields[0]) == BENCHMARK_COLUMNS[0], "header")
        .when(field_count == FAILED_TEST_FIELD_COUNT, "failed")
        .when(is_result, "result")
        .otherwise("invalid")
    )
    parsed = typed_lines.withColumns(
        {"status": status, "typed": when(is_result, col("typed"))}
    )
    return parsed.select(*lines.columns, "status", "typed.*")


def compute_speed_curve(lines: DataFrame) -> DataFrame:
    """Compute mean rates per file and producer speed, and flag whether processing kept up with the input."""
    points = (
        _parse_suite_results(lines, "speed")
        .groupBy("file_name", "msg_p_s")
        .agg(
            count("*").alias("results"),
            *(avg(name).alias(name) for name in METRIC_COLUMNS),
        )
    )
    keeps_up = col("avg_ops") >= col("avg_ips") * MIN_THROUGHPUT_RATIO
    return points.select(
        "file_name",
        "msg_p_s",
        _point_number(["file_name"], "msg_p_s"),
        "results",
        *METRIC_COLUMNS,
        keeps_up.alias("keeps_up"),
    )


def compute_fault_curves(lines: DataFrame) -> DataFrame:
    """Compute mean rates per file, fault kind and fault rate. Fault-free tests are the baseline of all three curves."""

    def isolated_fault_rate(rate_col: str) -> Column:
        other_rate_a, other_rate_b = (
            col(name) for name in FAULT_RATE_COLUMNS if name != rate_col
        )
        return when((other_rate_a == 0) & (other_rate_b == 0), col(rate_col)).alias(
            rate_col.removeprefix("p_")
        )

    points = (
        _parse_suite_results(lines, "faults")
        .select(
            "file_name",
            "avg_ips",
            "avg_ops",
            *map(isolated_fault_rate, FAULT_RATE_COLUMNS),
        )
        .unpivot(["file_name", "avg_ips", "avg_ops"], None, "fault_kind", "fault_rate")
        .filter(col("fault_rate").isNotNull())
        .groupBy("file_name", "fault_kind", "fault_rate")
        .agg(
            count("*").alias("results"),
            avg("avg_ips").alias("avg_ips"),
            avg("avg_ops").alias("avg_ops"),
        )
    )
    curve_keys = ["file_name", "fault_kind"]
    return points.select(
        *curve_keys,
        _point_number(curve_keys, "fault_rate"),
        "fault_rate",
        "results",
        "avg_ips",
        "avg_ops",
    )


def compute_parallelism_curve(lines: DataFrame) -> DataFrame:
    """Compute the processing rate per file, run and sensor count, along with the total across runs."""
    curve_keys = ["file_name", "run_id"]
    results = _parse_suite_results(lines, "parallelism").fillna({"run_id": ""})
    points = results.groupBy(*curve_keys, "n_sensors").agg(
        avg("avg_ops").alias("avg_ops")
    )
    baseline_ops = first("avg_ops").over(
        Window.partitionBy(*curve_keys).orderBy("n_sensors")
    )
    return with_group_aggregates(
        points, ["file_name", "n_sensors"], runs=count("*"), total_ops=F.sum("avg_ops")
    ).select(
        *curve_keys,
        "n_sensors",
        _point_number(curve_keys, "n_sensors"),
        "avg_ops",
        try_divide("avg_ops", baseline_ops).alias("relative_ops"),
        "runs",
        "total_ops",
    )


def _parse_suite_results(lines: DataFrame, suite: str) -> DataFrame:
    return parse_lines(lines.filter(col("suite") == suite)).filter(
        col("status") == "result"
    )


def _point_number(curve_keys: list[str], setting_col: str) -> Column:
    """Number each curve's points. The window runs over one row per distinct setting, not the raw lines."""
    return (
        row_number()
        .over(Window.partitionBy(*curve_keys).orderBy(setting_col))
        .alias("point_no")
    )


def benchmark_csv_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load benchmark lines into a typed table, partitioned by status so failed and invalid lines can be traced."""
    saved_lines = save_partitioned(
        parse_lines(read_table(spark, data_dir, "benchmark_lines")), "status", output
    )
    return saved_lines.select(
        "file_name", "line_no", "status", *BENCHMARK_COLUMNS, "run_id"
    )


def benchmark_speed_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput by producer speed, to find where the monitor starts to fall behind."""
    return compute_speed_curve(read_table(spark, data_dir, "benchmark_lines"))


def benchmark_fault_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput by the rate of extra fields, missing values and irrelevant messages."""
    return compute_fault_curves(read_table(spark, data_dir, "benchmark_lines"))


def benchmark_parallelism_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report throughput by sensor count, per query run and in total."""
    return compute_parallelism_curve(read_table(spark, data_dir, "benchmark_lines"))
