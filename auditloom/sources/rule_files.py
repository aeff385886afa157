"""Readers for YAML rule files, which map rule names to their sensors and filter fields."""

from collections.abc import Iterator

import pyarrow as pa
import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline, lit

from auditloom import schemas
from auditloom.operators.rules import DEFAULT_SENSOR, FILTER_FIELDS, build_rule_catalog
from auditloom.storage import FileStore
from auditloom.workspace import materialize

_LIST_FIELDS = ("sensors", *FILTER_FIELDS)
_RULE_TYPE = pa.struct(
    [("rule_name", pa.string()), ("priority", pa.int32())]
    + [(field, pa.list_(pa.string())) for field in _LIST_FIELDS]
)


class RuleFileError(ValueError):
    """Raised when a rule file is missing or invalid."""


def parse_rule_file(text: str) -> pa.StructArray:
    """Parse a YAML rule file, using each rule's position as its priority.

    Non-mapping entries, non-list fields and non-string terms are ignored.
    """
    try:
        document = _load_yaml_with_string_keys(text)
    except Exception as error:
        # Besides YAMLError, the loader propagates any error raised by a malformed date or number.
        raise RuleFileError(f"Not valid YAML: {error}") from error
    if not isinstance(document, dict):
        raise RuleFileError("The top level must map rule names to rules")
    rules = [
        (name, priority, *(_filter_strings(rule.get(field)) for field in _LIST_FIELDS))
        for priority, (name, rule) in enumerate(document.items(), start=1)
        if isinstance(rule, dict)
    ]
    try:
        return pa.array(rules, _RULE_TYPE)
    except UnicodeError as error:
        raise RuleFileError(f"Not valid Unicode: {error}") from error


def read_rule_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the YAML rule file at ``path``. Raise :class:`RuleFileError` if missing or invalid."""
    store = FileStore(spark, path)
    if not store.is_file():
        raise RuleFileError(f"No rule file at {path}")
    try:
        rules = parse_rule_file(store.read_text())
    except (RuleFileError, UnicodeDecodeError) as error:
        raise RuleFileError(f"{path}: {error}") from error
    return spark.createDataFrame(pa.Table.from_struct_array(rules), schemas.RULES)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read rules as Parquet if ``path`` is a directory or ``.parquet`` file, otherwise as YAML."""
    store = FileStore(spark, path)
    if path.endswith(".parquet") or (store.exists() and not store.is_file()):
        return spark.read.schema(schemas.RULES).parquet(path)
    return read_rule_file(spark, path)


class RuleRevisions:
    """Rule file revisions, each validated once. An invalid revision does not affect the others."""

    def __init__(self, rule_files: DataFrame, sensor: str = DEFAULT_SENSOR):
        parse_udf = arrow_udf(_parse_or_null, f"array<struct<{schemas.RULES}>>")
        parsed_df = rule_files.select(
            "revision", "deployed_at", parse_udf("yaml_text").alias("rules")
        )
        self._revisions = materialize(parsed_df)
        self._accepted = self._revisions.filter(col("rules").isNotNull())
        self._sensor = sensor

    def accepted(self) -> DataFrame:
        """Return ``revision`` and ``deployed_at`` for valid files, even those with no rules."""
        return self._accepted.drop("rules")

    def rejected(self) -> DataFrame:
        """Return the ``revision`` of each invalid file."""
        return self._revisions.filter(col("rules").isNull()).select("revision")

    def catalog(self) -> DataFrame:
        """Return the sensor's rule catalog for every valid file, with its ``revision``."""
        return build_rule_catalog(
            self._accepted.select("revision", inline("rules")), self._sensor
        )

    def newest(self) -> tuple[int | None, DataFrame]:
        """Return the highest valid revision and its catalog, or ``None`` and an empty catalog."""
        revision = self._accepted.agg(F.max("revision")).collect()[0][0]
        return revision, self.catalog().filter(col("revision") == lit(revision))


def _load_yaml_with_string_keys(text: str) -> object:
    """Load a YAML document, preserving top-level keys such as ``007`` or ``on`` as strings."""
    loader = yaml.SafeLoader(text)
    root = loader.get_single_node()
    if not isinstance(root, yaml.MappingNode):
        return None
    loader.flatten_mapping(root)
    root.value = [
        (
            yaml.ScalarNode(loader.DEFAULT_SCALAR_TAG, loader.construct_scalar(name)),
            rule,
        )
        for name, rule in root.value
    ]
    return loader.construct_document(root)


def _filter_strings(value: object) -> list[str] | None:
    return (
        [item for item in value if isinstance(item, str)]
        if isinstance(value, list)
        else None
    )


def _parse_or_null(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    def try_parse_rules(text: str) -> list[dict] | None:
        try:
            return parse_rule_file(text).to_pylist()
        except RuleFileError:
            return None

    for batch in batches:
        yield pa.array(map(try_parse_rules, batch.to_pylist()), pa.list_(_RULE_TYPE))
