"""Fixed-schema readers of the landed and stored tables.

A table named ``t`` lives at ``<tables_dir>/t.parquet`` (one file or a folder of part
files, as Spark writes it). Readers always pass the declared schema, so no data is
sampled to infer types; ``verify`` also compares the declared schema with the file
footer and raises on a mismatch instead of silently reading NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StructType

from accountlens.config import ensure_utc
from accountlens.schemas import TABLES


#: Tables whose rows belong to no run.
WHOLE_TABLES = ("profiles",)


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a readable Parquet table exists at ``path`` (its footer can be opened)."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def version_paths(spark: SparkSession, tables_dir: str, name: str) -> tuple[str | None, str]:
    """Where the newest version of a table lies (None without any), and where the next one goes.

    A table that can't be replaced part by part is written whole, beside its earlier versions:
    ``t.parquet``, ``t.2.parquet`` and so on. So readers of the earlier ones are never disturbed.
    """
    newest, following, number = None, table_path(tables_dir, name), 1
    while table_exists(spark, following):
        number += 1
        newest, following = following, table_path(tables_dir, f"{name}.{number}")
    return newest, following


def current_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """The newest version of a table that is written whole; the only place of any other."""
    return (name in WHOLE_TABLES and version_paths(spark, tables_dir, name)[0]) or table_path(tables_dir, name)


def _fits(stored: DataType, declared: DataType) -> bool:
    if isinstance(stored, DecimalType) and isinstance(declared, DecimalType):
        return stored.scale == declared.scale and stored.precision <= declared.precision
    return stored == declared


def verify_schema(spark: SparkSession, path: str, expected: StructType) -> None:
    """Compare the footer schema at ``path`` with ``expected`` by name and type.

    A column that splits the table into folders has no type of its own and is compared by
    name. A decimal may be stored narrower than declared.
    """
    actual = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    in_files = set(spark.read.option("recursiveFileLookup", "true").parquet(path).columns)
    problems = []
    for f in expected.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif f.name in in_files and not _fits(actual[f.name], f.dataType):
            problems.append(f"{f.name}: stored {actual[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    extra = sorted(set(actual) - {f.name for f in expected.fields})
    if extra:
        problems.append(f"undeclared columns {extra}")
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_table(spark: SparkSession, tables_dir: str, name: str, verify: bool = False) -> DataFrame:
    """Read one table with its declared schema."""
    path = current_path(spark, tables_dir, name)
    schema = TABLES[name]
    if verify:
        verify_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


@dataclass
class Tables:
    """Lazily opened tables of one folder.

    Each table is opened once per instance, so every query built from one instance
    sees the same file listing, i.e. one consistent read of the folder.
    """

    spark: SparkSession
    tables_dir: str
    verify: bool = False
    _open: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        ensure_utc(self.spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._open:
            self._open[name] = read_table(self.spark, self.tables_dir, name, self.verify)
        return self._open[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A view of the same folder with some tables swapped for given frames."""
        other = Tables(self.spark, self.tables_dir, self.verify)
        other._open.update(self._open)
        other._open.update(frames)
        return other
