"""Picklist catalogs: normalising items, first loads, syncing and auditing.

A catalog holds, per user space (``catalog_id``) and form field (``entity``),
the ordered picklist items ``(pos, item_id, name)``. A space is loaded once:
its first load wins and later loads are never applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickwise.functions.json import as_object, number_or_text, strict_bigint, truthy, vtype
from pickwise.functions.strings import ustrip
from pickwise.schemas import CATALOG_COLUMNS, ID_ALIASES, ID_FALLBACK, NAME_ALIASES, SOURCE_TO_ENTITY
from pickwise.sources.picklists import decode_picklists, spread_over_cores, with_decoded_items


def _entity_of(source: Column, mapping: dict[str, str]) -> Column:
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), source)


def _alias_columns(keys: list[str], prefix: str) -> list[Column]:
    return [F.try_element_at(F.col("_obj"), F.lit(k)).alias(f"{prefix}{i}") for i, k in enumerate(keys)]


def normalize_picklists(decoded: DataFrame, entities: dict[str, str] | None = None) -> DataFrame:
    """Catalog items from decoded elements, by the service's id and name aliases.

    Only JSON objects count. The id is the first truthy of the id aliases,
    else the fallback alias whatever it holds, and must convert to a 64-bit
    integer; the name is the first truthy name alias, a string or a number,
    stripped. Unknown sources are dropped. The alias values are computed in
    stages so each is read from the item once.
    """
    entities = entities or SOURCE_TO_ENTITY
    staged = decoded.select(
        "response_id",
        F.col("space_key").alias("catalog_id"),
        _entity_of(F.col("source"), entities).alias("entity"),
        "pos",
        as_object(F.col("item")).alias("_obj"),
    ).filter(F.col("_obj").isNotNull() & F.col("entity").isNotNull())
    staged = staged.select(
        "response_id", "catalog_id", "entity", "pos",
        *_alias_columns(ID_ALIASES, "_i"),
        F.try_element_at(F.col("_obj"), F.lit(ID_FALLBACK)).alias("_fallback"),
        *_alias_columns(NAME_ALIASES, "_n"),
    )
    n_ids, n_names = len(ID_ALIASES), len(NAME_ALIASES)
    staged = staged.select(
        "*",
        *[vtype(F.col(f"_i{i}")).alias(f"_ti{i}") for i in range(n_ids)],
        *[vtype(F.col(f"_n{i}")).alias(f"_tn{i}") for i in range(n_names)],
    )
    chosen = staged.select(
        "response_id", "catalog_id", "entity", "pos",
        F.coalesce(*[F.when(truthy(F.col(f"_i{i}"), F.col(f"_ti{i}")), F.col(f"_i{i}")) for i in range(n_ids)],
                   F.col("_fallback")).alias("_id"),
        F.coalesce(*[F.when(truthy(F.col(f"_n{i}"), F.col(f"_tn{i}")), F.col(f"_n{i}"))
                     for i in range(n_names)]).alias("_name"),
    )
    # A generator keeps the item as a unit: a plain filter here would be pushed
    # down and inline every alias test into one oversized predicate.
    typed = F.struct(
        strict_bigint(F.col("_id")).alias("item_id"),
        ustrip(number_or_text(F.col("_name"))).alias("name"),
    )
    kept = F.filter(F.array(typed), lambda x: x["item_id"].isNotNull() & x["name"].isNotNull())
    return chosen.select("response_id", "catalog_id", "entity", "pos", F.inline(kept))


def first_loads(responses: DataFrame) -> DataFrame:
    """(space_key, load_id) of each space's first load: earliest fetch, then smaller load id."""
    per_load = responses.groupBy("space_key", "load_id").agg(F.min("fetched_at").alias("_t0"))
    return per_load.groupBy("space_key").agg(
        F.min_by("load_id", F.struct("_t0", "load_id")).alias("load_id")
    )


def first_load_responses(responses: DataFrame) -> DataFrame:
    """The responses of each space's first load."""
    return responses.join(first_loads(responses), ["space_key", "load_id"], "left_semi")


def catalog_from_responses(responses: DataFrame, entities: dict[str, str] | None = None) -> DataFrame:
    """Catalog rows of the given responses (no load selection)."""
    return normalize_picklists(decode_picklists(responses), entities).select(*CATALOG_COLUMNS)


def load_catalogs(responses: DataFrame, entities: dict[str, str] | None = None) -> DataFrame:
    """Every space's catalog from its first load; later loads are ignored."""
    return catalog_from_responses(first_load_responses(responses), entities)


def loaded_spaces(responses: DataFrame) -> DataFrame:
    """Spaces that have been loaded (any response), with the load that counts."""
    return first_loads(responses)


def sync_catalog(catalog: DataFrame, loaded: DataFrame, incoming: DataFrame,
                 entities: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Add first loads of spaces not loaded yet; returns the new catalog and loaded set.

    Spaces in ``loaded`` gain nothing, even when their lists came back empty,
    so applying the same batch twice changes nothing.
    """
    fresh = incoming.join(loaded.select("space_key"), "space_key", "left_anti")
    new_loaded = first_loads(fresh)
    added = catalog_from_responses(fresh.join(new_loaded, ["space_key", "load_id"], "left_semi"), entities)
    return (
        catalog.select(*CATALOG_COLUMNS).unionByName(added),
        loaded.select("space_key", "load_id").unionByName(new_loaded.select("space_key", "load_id")),
    )


def catalog_quality_report(responses: DataFrame, entities: dict[str, str] | None = None) -> DataFrame:
    """Per catalog and field of first loads: elements, kept, dropped, repeated ids and names, blanks."""
    entities = entities or SOURCE_TO_ENTITY
    # Both counts below read the elements; the payloads are decoded once.
    decoded = decode_picklists(first_load_responses(responses)).checkpoint(eager=True)
    elements = (
        decoded.withColumn("entity", _entity_of(F.col("source"), entities))
        .filter(F.col("entity").isNotNull())
        .groupBy(F.col("space_key").alias("catalog_id"), "entity")
        .agg(F.count(F.lit(1)).alias("elements"))
    )
    kept = normalize_picklists(decoded, entities)
    first_id_pos = F.min("pos").over(_list_window("item_id"))
    first_name_pos = F.min("pos").over(_list_window(F.lower("name")))
    flagged = kept.select(
        "catalog_id", "entity", "name",
        (F.col("pos") > first_id_pos).alias("_dup_id"),
        (F.col("pos") > first_name_pos).alias("_dup_name"),
    )
    stats = flagged.groupBy("catalog_id", "entity").agg(
        F.count(F.lit(1)).alias("kept"),
        F.count_if("_dup_id").alias("dup_ids"),
        F.count_if("_dup_name").alias("dup_names"),
        F.count_if(F.col("name") == "").alias("blank_names"),
    )
    joined = elements.join(stats, ["catalog_id", "entity"], "left")
    return joined.select(
        "catalog_id", "entity", "elements",
        F.coalesce("kept", F.lit(0)).alias("kept"),
        (F.col("elements") - F.coalesce("kept", F.lit(0))).alias("dropped"),
        F.coalesce("dup_ids", F.lit(0)).alias("dup_ids"),
        F.coalesce("dup_names", F.lit(0)).alias("dup_names"),
        F.coalesce("blank_names", F.lit(0)).alias("blank_names"),
    )


def _list_window(extra: Column | str):
    from pyspark.sql import Window

    return Window.partitionBy("catalog_id", "entity", extra)


def share_catalogs(catalog: DataFrame, spaces: DataFrame) -> DataFrame:
    """Group spaces with identical picklists; ``shared_id`` is the smallest space key of a group.

    Each space's lists reduce to a fingerprint: the row count and the XOR of
    two independent 64-bit hashes of its (entity, pos, item_id, name) rows.
    Rows are unique per position, so the XOR is order-free and exact up to
    hash collisions; no list is collected or compared pairwise.
    """
    prints = catalog.groupBy(F.col("catalog_id").alias("space_key")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.bit_xor(F.xxhash64(F.lit("a"), "entity", "pos", "item_id", "name")).alias("_h1"),
        F.bit_xor(F.xxhash64(F.lit("b"), "entity", "pos", "item_id", "name")).alias("_h2"),
    )
    every = spaces.select("space_key").distinct().join(prints, "space_key", "left").select(
        "space_key",
        F.coalesce("_rows", F.lit(0)).alias("_rows"),
        F.coalesce("_h1", F.lit(0)).alias("_h1"),
        F.coalesce("_h2", F.lit(0)).alias("_h2"),
    )
    key = ["_rows", "_h1", "_h2"]
    groups = every.groupBy(*key).agg(F.min("space_key").alias("shared_id"), F.count(F.lit(1)).alias("group_size"))
    return every.join(groups, key).select("space_key", "shared_id", "group_size")


def catalog_drift(responses: DataFrame, entities: dict[str, str] | None = None) -> DataFrame:
    """Ids added or removed between a space's first load and its latest load.

    The latest load is the one with the latest earliest fetch (ties to the
    larger load id). Only spaces with more than one load are compared.
    """
    per_load = responses.groupBy("space_key", "load_id").agg(F.min("fetched_at").alias("_t0"))
    ends = per_load.groupBy("space_key").agg(
        F.min_by("load_id", F.struct("_t0", "load_id")).alias("_first"),
        F.max_by("load_id", F.struct("_t0", "load_id")).alias("_latest"),
        F.count(F.lit(1)).alias("_loads"),
    ).filter(F.col("_loads") > 1)

    def ids_of(which: str, flag: str) -> DataFrame:
        chosen = responses.join(ends.select("space_key", F.col(which).alias("load_id")),
                                ["space_key", "load_id"], "left_semi")
        return (catalog_from_responses(chosen, entities)
                .select(F.col("catalog_id").alias("space_key"), "entity", "item_id")
                .distinct().withColumn(flag, F.lit(True)))

    both = ids_of("_first", "_in_first").join(ids_of("_latest", "_in_latest"),
                                               ["space_key", "entity", "item_id"], "full")
    return both.filter(F.col("_in_first").isNull() | F.col("_in_latest").isNull()).select(
        "space_key", "entity", "item_id",
        F.when(F.col("_in_latest").isNull(), "removed").otherwise("added").alias("change"),
    )


def shared_lists(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each different picklist once: (owners, lists).

    ``owners``: catalog_id, entity, list_id. ``lists``: the rows of the catalog's different
    lists, with the list_id as catalog_id and no entity. A list_id is a 128-bit digest of the
    list's rows, so equal lists have it in common wherever and whenever they are loaded.
    """
    row = [F.xxhash64(F.lit(seed), "pos", "item_id", "name") for seed in (1, 2)]
    owners = catalog.groupBy("catalog_id", "entity").agg(F.concat_ws(
        "-", F.count(F.lit(1)), *(F.hex(F.bit_xor(x)) for x in row)).alias("list_id")).checkpoint(eager=True)
    first = owners.groupBy("list_id").agg(F.min(F.struct("catalog_id", "entity")).alias("_first")).select("list_id", "_first.*")
    lists = catalog.join(first, ["catalog_id", "entity"]).select(
        F.col("list_id").alias("catalog_id"), F.lit("").alias("entity"), "pos", "item_id", "name")
    return owners, spread_over_cores(lists.checkpoint(eager=True), "catalog_id", "pos")


def catalog_versions(responses: DataFrame, entities: dict[str, str] | None = None) -> DataFrame:
    """Every item of every picklist with the time it was valid under one name.

    A list's versions are its responses that decode to an array, even an empty one, by time;
    of several at one time the largest response id counts. Consecutive versions that hold an
    item under the same name make one row, from the first of them until the version after the
    last; ``valid_to`` is null if that is the latest version.
    """
    entities = entities or SOURCE_TO_ENTITY
    decoded = with_decoded_items(responses).filter(F.col("reason").isNull() | (F.col("reason") == "empty_array")).select(
        "response_id", "space_key", "source", "load_id", "fetched_at", "items").checkpoint(eager=True)
    heads = decoded.select("response_id", "space_key", _entity_of(F.col("source"), entities).alias("entity"), "fetched_at")
    heads = heads.filter(F.col("entity").isNotNull()).groupBy("space_key", "entity", "fetched_at").agg(
        F.max("response_id").alias("response_id"))
    by_list = Window.partitionBy("space_key", "entity").orderBy("fetched_at")
    heads = heads.withColumns({"version": F.row_number().over(by_list), "until": F.lead("fetched_at").over(by_list)})
    items = normalize_picklists(decoded.select(
        "response_id", "space_key", "source", F.posexplode("items").alias("pos", "item")), entities)
    items = items.groupBy("response_id", "item_id").agg(F.min_by("name", "pos").alias("name"))
    held = items.join(heads, "response_id")
    same = Window.partitionBy("space_key", "entity", "item_id", "name").orderBy("version")
    runs = held.withColumn("_run", F.col("version") - F.row_number().over(same))
    return runs.groupBy("space_key", "entity", "item_id", "name", "_run").agg(
        F.min("fetched_at").alias("valid_from"), F.max_by("until", "version").alias("valid_to")).drop("_run")
