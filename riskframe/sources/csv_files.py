"""Read and write UTF-8 CSV files and folders with headers, always resolving columns by name.

Files are read line by line so that they can be split across tasks. A line break in a quoted value
would split its record, so a line with an unclosed quote raises an error. A file is read in
multiline mode instead if its first record spans several lines (``write_csv`` guarantees this for
files with multiline records), or if the optional ``multiline`` scan finds such a record.
"""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    concat_ws,
    desc,
    format_string,
    from_csv,
    get,
    inline,
    raise_error,
    trim,
    when,
)

from riskframe.operators.rows import create_local_df, where_computed
from riskframe.sources import files

_SPARK_WRITE_ID = re.compile(
    r"/part-\d+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})[^/]*$"
)
_MAX_INDIVIDUAL_PROBES = 3


@dataclass(frozen=True)
class Dialect:
    """The field delimiter and quote escape character of a CSV format."""

    sep: str = ","
    escape: str = "\\"

    @property
    def options(self) -> dict[str, str]:
        """The options for Spark's CSV data source."""
        return {"sep": self.sep, "escape": self.escape}

    @property
    def unfinished_line(self) -> str:
        """A regex, valid in Python and Java, matching a line that ends inside a quoted field."""
        sep = re.escape(self.sep)
        escape = re.escape(self.escape)
        quoted_text = (
            '(?:[^"]++|"")*+'
            if self.escape == '"'
            else f'(?:[^"{escape}]++|{escape}.?)*+'
        )
        return f'(?s)^(?:(?:"{quoted_text}"|(?!"))[^{sep}]*+{sep})*+"{quoted_text}(?!.)'

    def names(self, header: str) -> list[str]:
        """Parse column names from a header, suffixing blank and duplicate ones with their index."""
        escape = None if self.escape == '"' else self.escape
        names = next(csv.reader([header], delimiter=self.sep, escapechar=escape))
        lowercase_names = [name.lower() for name in names]
        return [
            (
                name
                if name and lowercase_names.count(name.lower()) == 1
                else f"{name or '_c'}{index}"
            )
            for index, name in enumerate(names)
        ]


SPARK_DIALECT = Dialect()
STANDARD_DIALECT = Dialect(escape='"')


def write_csv(
    df: DataFrame,
    path: str,
    dialect: Dialect = SPARK_DIALECT,
    single_file: bool = False,
) -> None:
    """Overwrite a folder with CSV files with headers, preserving whitespace and fractional seconds.

    Multiline records, if there are any, are written to separate files in a second pass. All other
    files stay splittable, and each file can be read independently. For a table of bounded size,
    ``single_file`` instead writes one file with the multiline records first.
    """

    def write(output_df: DataFrame, mode: str) -> None:
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        output_df.write.csv(
            path, mode=mode, header=True, **whitespace_options, **dialect.options
        )

    text = concat_ws(
        "", *(_quoted_column(name) for name, dtype in df.dtypes if dtype == "string")
    )
    has_line_break = text.contains("\n") | text.contains("\r")
    timestamp_casts = {
        name: col(name).cast("string")
        for name, dtype in df.dtypes
        if "timestamp" in dtype
    }
    flagged = df.withColumns({**timestamp_casts, "_has_break": has_line_break})
    observation = Observation()
    if single_file:
        ordered = flagged.coalesce(1).sortWithinPartitions(desc("_has_break"))
        write(ordered.drop("_has_break"), "overwrite")
        return
    observed = flagged.observe(observation, bool_or("_has_break").alias("line_breaks"))
    write(observed.where("not _has_break").drop("_has_break"), "overwrite")
    if observation.get.get("line_breaks"):
        write(where_computed(flagged, col("_has_break")).drop("_has_break"), "append")


def read_layouts(
    spark: SparkSession,
    path: str,
    name_pattern: str = "*",
    dialect: Dialect = SPARK_DIALECT,
    multiline: bool = False,
) -> list[DataFrame]:
    """Read the matching files under ``path`` as strings, into one DataFrame per distinct header.

    By default, Spark maps the columns of all files by position to the first header it sees. Header
    detection reads only a file's first lines, and only one part file per Spark write. With
    ``multiline``, an extra pass finds the files that have line breaks in any record.
    """
    listing_options = {"pathGlobFilter": name_pattern, "recursiveFileLookup": True}
    all_lines = (
        spark.read.text(path, **listing_options) if files.exists(spark, path) else None
    )
    input_files = (
        [] if all_lines is None else sorted(map(_normalize_uri, all_lines.inputFiles()))
    )
    files_by_write_id = defaultdict(list)
    for file in input_files:
        match = _SPARK_WRITE_ID.search(file)
        files_by_write_id[match.group(1) if match else file].append(file)

    multiline_files = (
        _find_multiline_files(all_lines, dialect)
        if multiline and input_files
        else set()
    )
    # Sample the last part file of each write, since only the first can have no records.
    parts_by_sample = {parts[-1]: parts for parts in files_by_write_id.values()}
    files_by_layout = defaultdict(list)
    for header, starts_multiline, samples in _probe_headers(
        spark, list(parts_by_sample), dialect
    ):
        for file in (part for sample in samples for part in parts_by_sample[sample]):
            files_by_layout[header, starts_multiline or file in multiline_files].append(
                file
            )
    if not files_by_layout:
        raise FileNotFoundError(f"No CSV data file at {path}")

    def read_layout(header: str, is_multiline: bool, paths: list[str]) -> DataFrame:
        if is_multiline:
            reader = spark.read.options(header=True, multiLine=True, **dialect.options)
            return reader.csv(_escape_globs(paths)).toDF(*dialect.names(header))
        lines = (
            all_lines
            if len(paths) == len(input_files)
            else spark.read.text(_escape_globs(paths))
        )
        return _parse_lines(lines, header, dialect)

    return [
        read_layout(header, is_multiline, paths)
        for (header, is_multiline), paths in files_by_layout.items()
    ]


def _parse_lines(lines: DataFrame, header: str, dialect: Dialect) -> DataFrame:
    """Parse single-line CSV records, skipping blank lines and header lines."""
    names = dialect.names(header)
    line = col("value")
    unclosed_quote_error = raise_error(
        format_string(
            "A quoted value in %s does not end on its line; read such files as multiline",
            "_metadata.file_path",
        )
    )
    validated_line = when(
        _has_unclosed_quote(line, dialect), unclosed_quote_error
    ).otherwise(line)
    schema = ", ".join(f"c{index} string" for index in range(len(names)))
    fields = inline(array(from_csv(validated_line, schema, dialect.options)))
    return (
        lines.where((trim(line) != "") & (line != header)).select(fields).toDF(*names)
    )


def _has_unclosed_quote(line: Column, dialect: Dialect) -> Column:
    return line.contains('"') & line.rlike(dialect.unfinished_line)


def _find_multiline_files(lines: DataFrame, dialect: Dialect) -> set[str]:
    multiline_paths = lines.where(_has_unclosed_quote(col("value"), dialect)).select(
        "_metadata.file_path"
    )
    return {_normalize_uri(uri) for (uri,) in multiline_paths.distinct().collect()}


def _probe_headers(
    spark: SparkSession, paths: list[str], dialect: Dialect
) -> list[tuple]:
    """Return tuples of a header, whether the first record is multiline, and the matching paths.

    A few files are probed with one Spark job each. Larger sets are probed in a single job, which
    deduplicates the headers.
    """
    if len(paths) <= _MAX_INDIVIDUAL_PROBES:
        non_blank_dfs = (
            spark.read.text(_escape_globs([path])).where(trim("value") != "")
            for path in paths
        )
        heads = ([row.value for row in df.take(2)] for df in non_blank_dfs)
        match_unclosed_quote = re.compile(dialect.unfinished_line).match
        return [
            (h[0], any(map(match_unclosed_quote, h[1:])), [path])
            for path, h in zip(paths, heads)
            if h
        ]
    paths_df = create_local_df(spark, ([path] for path in paths), "path string")
    heads = paths_df.mapInArrow(
        _read_leading_lines, "path string, lines array<string>"
    ).where("size(lines) > 0")
    starts_multiline = _has_unclosed_quote(get("lines", 1), dialect).eqNullSafe(True)
    grouped = heads.groupBy(get("lines", 0), starts_multiline).agg(collect_list("path"))
    return sorted(grouped.collect(), key=lambda row: min(row[2]))


def _read_leading_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def read_head(location: str) -> list[str]:
        file_system, path = files.resolve_arrow_path(location)
        with io.TextIOWrapper(
            file_system.open_input_stream(path), "utf-8-sig", "replace"
        ) as stream:
            return list(
                islice((line.rstrip("\n") for line in stream if line.strip(" \n")), 2)
            )

    for batch in batches:
        heads = [read_head(location) for location in batch["path"].to_pylist()]
        yield batch.append_column("lines", pa.array(heads, pa.list_(pa.string())))


def _quoted_column(name: str) -> Column:
    """Return a column by its literal name, as external headers may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def _normalize_uri(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)


def _escape_globs(paths: list[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
