"""Typed SKU tables built from raw catalogue records.

Each resource type (virtual machines, disks, dedicated hosts, availability sets
and snapshots) becomes one typed table.  A table is a single row-local
projection of ``sku_records``: no shuffle, no Python.  The capability list of a
record is parsed once (see :func:`typed_sku_records`), filtered down to the names the table reads and turned
into a struct with one field per name; every capability column is then a
field access plus a strict cast.

A record that cannot be typed (its region list is not a list of at most one
region, its capability list is not a JSON array, a capability it reads appears
twice, or a value fails its type) is not loaded; :func:`sku_quarantine` lists
it with the first reason that applies.  Loading never fails on one bad record.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebook.functions.json import first_element, is_json_array, json_array_size, parse_capabilities
from pricebook.functions.text import clean_restrictions, null_sentinel, typed_value
from pricebook.schemas import (
    AVAILABILITY_SET_SPEC,
    DISK_COMPAT_SPEC,
    DISK_SPEC,
    HOST_SPEC,
    SKU_SPECS,
    SNAPSHOT_SPEC,
    VM_COMPAT_SPEC,
    VM_SPEC,
    SkuTableSpec,
)

REASON = "quarantine_reason"
REASONS = ("locations", "capabilities_not_array", "duplicate_capability", "bad_value")

# Plain text fields of every SKU table: output name and source column.
_TEXT_FIELDS = (
    ("capacity", "capacity"),
    ("costs", "costs"),
    ("family", "family"),
    ("kind", "kind"),
)
_NAME_FIELDS = (
    ("name", "name"),
    ("resourcetype", "resource_type"),
)
_TAIL_FIELDS = (
    ("size", "size"),
    ("tier", "tier"),
)


def _column_name(capability: str) -> str:
    return capability.lower()


def _bad_capability(spec: SkuTableSpec):
    """Lambda flagging a read capability entry whose value (other than ``null``) fails its type."""
    by_kind: dict[str, list[str]] = {}
    for name, kind in spec.capabilities:
        if kind != "string":
            by_kind.setdefault(kind, []).append(spec.key_of(name))

    def bad(entry: Column) -> Column:
        value = null_sentinel(entry["value"])
        flags = [
            entry["name"].isin(names) & value.isNotNull() & typed_value(value, kind).isNull()
            for kind, names in by_kind.items()
        ]
        return reduce(lambda a, b: a | b, flags, F.lit(False))

    return bad


def _read_keys(spec: SkuTableSpec) -> list[str]:
    """Distinct capability keys the table reads, in column order."""
    return list(dict.fromkeys(spec.key_of(n) for n, _ in spec.capabilities))


def _read_capabilities(spec: SkuTableSpec) -> Column:
    """The record's capability entries whose names the table reads; NULL unless a JSON array."""
    names = _read_keys(spec)
    return F.filter(parse_capabilities(F.col("capabilities")), lambda e: e["name"].isin(names))


def _capability_checks(spec: SkuTableSpec, wanted: Column) -> tuple[Column, Column, Column, Column]:
    """(struct of read capabilities, duplicate flag, not-an-array flag, bad-value flag) of a record."""
    names = _read_keys(spec)
    caps_text = F.col("capabilities")
    distinct_names = F.array_distinct(F.transform(wanted, lambda e: e["name"]))
    duplicate = F.coalesce(F.size(wanted) != F.size(distinct_names), F.lit(False))
    # Entries were read only if the text is an array, so it needs another look only where there are none.
    not_array = wanted.isNull() & caps_text.isNotNull() & ~is_json_array(caps_text)
    if not spec.strict_capabilities:
        not_array = F.lit(False)
    bad_value = F.coalesce(F.exists(wanted, _bad_capability(spec)), F.lit(False))
    # One JSON round trip turns the read entries into a struct with a field per
    # capability name: far cheaper than one map lookup per column.
    fields = ",".join(f"`{n}`:string" for n in names) or "`_none`:string"
    capstruct = F.when(~duplicate, F.from_json(F.to_json(F.map_from_entries(wanted)), f"struct<{fields}>"))
    return capstruct, duplicate, not_array, bad_value


def _location_columns(spec: SkuTableSpec) -> tuple[Column, Column]:
    """(locations output column, bad-locations flag)."""
    loc = F.col("locations")
    if spec.location_mode == "single":
        size = json_array_size(loc)
        bad = loc.isNotNull() & (size.isNull() | (size > 1))
        value = F.when(size == 1, first_element(loc))
        return value, bad
    return null_sentinel(loc), F.lit(False)


def _reason(spec: SkuTableSpec, wanted: Column) -> Column:
    """The first quarantine reason that applies to a record of ``spec``'s type, else NULL."""
    _, duplicate, not_array, bad_value = _capability_checks(spec, wanted)
    _, bad_locations = _location_columns(spec)
    return (
        F.when(bad_locations, F.lit("locations"))
        .when(not_array, F.lit("capabilities_not_array"))
        .when(duplicate, F.lit("duplicate_capability"))
        .when(bad_value, F.lit("bad_value"))
    )


def typed_sku_records(records: DataFrame, spec: SkuTableSpec) -> DataFrame:
    """All records of ``spec``'s resource type, typed, with a quarantine reason column.

    ``quarantine_reason`` is NULL for loadable records.  The result keeps the
    source row count; callers split it into the table and its quarantine.
    """
    # The capability list is parsed inside a one-element explode: a filter on the
    # quarantine reason can then not be pushed below the parse, so each record's
    # JSON is parsed once instead of once in the filter and again in the projection.
    recs = records.where(F.col("resource_type") == spec.resource_type).select(
        "*", F.explode(F.array(_read_capabilities(spec))).alias("_wanted")
    )
    capmap, _, _, _ = _capability_checks(spec, F.col("_wanted"))
    locations, _ = _location_columns(spec)
    reason = _reason(spec, F.col("_wanted"))
    staged = recs.select(
        "run_id",
        "subscription_id",
        F.col("name").alias("_source_name"),
        F.col("locations").alias("_source_locations"),
        F.col("resource_type").alias("_source_resource_type"),
        null_sentinel(F.col("api_versions")).alias("apiversions"),
        capmap.alias("_caps"),
        *[null_sentinel(F.col(src)).alias(out) for out, src in _TEXT_FIELDS],
        F.col("location_info").alias(spec.location_info_column),
        locations.alias("locations"),
        *[null_sentinel(F.col(src)).alias(out) for out, src in _NAME_FIELDS],
        clean_restrictions(F.col("restrictions")).alias("restrictions"),
        *[null_sentinel(F.col(src)).alias(out) for out, src in _TAIL_FIELDS],
        null_sentinel(F.col("capabilities")).alias("_capabilities_text"),
        reason.alias(REASON),
    )
    cap_cols = [
        typed_value(null_sentinel(F.col("_caps").getField(spec.key_of(name))), kind).alias(_column_name(name))
        for name, kind in spec.capabilities
    ]
    return staged.select("*", *cap_cols)


def output_columns(spec: SkuTableSpec) -> list[str]:
    """Column order of a typed SKU table (without bookkeeping columns)."""
    caps = ["capabilities"] if spec.raw_capabilities else [_column_name(n) for n, _ in spec.capabilities]
    return [
        "run_id",
        "apiversions",
        *caps,
        "capacity",
        "costs",
        "family",
        "kind",
        spec.location_info_column,
        "locations",
        "name",
        "resourcetype",
        "restrictions",
        "size",
        "tier",
    ]


def build_sku_table(records: DataFrame, spec: SkuTableSpec) -> DataFrame:
    """The typed table of one resource type: its loadable records, repeats kept."""
    typed = typed_sku_records(records, spec)
    if spec.raw_capabilities:
        typed = typed.withColumn("capabilities", F.col("_capabilities_text"))
    return typed.where(F.col(REASON).isNull()).select(*output_columns(spec))


def virtual_machines(records: DataFrame, compat: bool = False) -> DataFrame:
    """Typed VM table: 38 named capabilities and the single region of each record.

    ``compat`` reads the network-interface count under its legacy misspelt key,
    so the table can be compared with legacy tables.
    """
    return build_sku_table(records, VM_COMPAT_SPEC if compat else VM_SPEC)


def disks(records: DataFrame, compat: bool = False) -> DataFrame:
    """Typed disk table: 31 IOPS, bandwidth, size and burst capabilities, bound by name.

    ``compat`` reproduces the legacy shifted bindings, where 16 columns hold a
    neighbouring capability, so the table can be compared with legacy tables.
    """
    return build_sku_table(records, DISK_COMPAT_SPEC if compat else DISK_SPEC)


def hosts(records: DataFrame) -> DataFrame:
    """Typed dedicated host table: cores, vCPUs per core, vCPUs and auto-placement."""
    return build_sku_table(records, HOST_SPEC)


def availability_sets(records: DataFrame) -> DataFrame:
    """Availability set table; a capability list that is not an array counts as empty."""
    return build_sku_table(records, AVAILABILITY_SET_SPEC)


def snapshots(records: DataFrame) -> DataFrame:
    """Snapshot table; the capability list is kept as raw text and nothing is rejected."""
    return build_sku_table(records, SNAPSHOT_SPEC)


QUARANTINED_TABLES = ("virtual_machines", "disks", "hosts", "availability_sets")


def sku_quarantine(records: DataFrame) -> DataFrame:
    """SKU records the typed tables cannot load, with the first reason that applies.

    One row per rejected source row (repeats kept): run_id, resource_type, the
    source name and locations text, and the reason.  One pass over the records:
    each record is judged by the rules of its own resource type.
    """
    specs = [SKU_SPECS[t] for t in QUARANTINED_TABLES]
    rtype = F.col("resource_type")

    def by_type(make) -> Column:
        out = None
        for spec in specs:
            out = (F.when if out is None else out.when)(rtype == spec.resource_type, make(spec))
        return out

    judged = records.where(rtype.isin([s.resource_type for s in specs])).select(
        "run_id", "resource_type", "name", "locations", "capabilities",
        F.explode(F.array(by_type(_read_capabilities))).alias("_wanted"),
    )
    reason = by_type(lambda spec: _reason(spec, F.col("_wanted")))
    return judged.select("run_id", "resource_type", "name", "locations", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
