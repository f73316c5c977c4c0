"""Decode the directory's raw responses into flat, typed profiles."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterline.functions.times import from_epoch_seconds
from musterline.functions.variants import (
    any_non_string,
    is_object,
    is_present,
    extract_fields,
    quote_numbers,
    text,
    unquote_numbers,
    try_parse_bigint,
)

# Record fields that the tracker does not use.
PRUNED_FIELDS = (
    "battle_rank",
    "certs",
    "daily_ribbon",
    "head_id",
    "name.first_lower",
    "times",
    "prestige_level",
    "profile_id",
    "title_id",
)
# Numeric fields, which arrive as strings. Their order determines which defect is reported.
OUTFIT_NUMERIC_FIELDS = (
    "leader_character_id",
    "member_count",
    "outfit_id",
    "outfit_id_merged",
    "time_created",
)
CHARACTER_NUMERIC_FIELDS = ("character_id", "faction_id", "world_id")

RESPONSE_LEVEL_POS = -1


def explode_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses and explode each one's list into rows of `pos` and JSON `record`.

    A response with no elements keeps one row with a null `pos`. `malformed` is true if the body is
    not a JSON object or its list is not an array.
    """
    path = "$.character_list"
    parsed = (
        responses.dropDuplicates(["response_id"])
        .withColumn("json", F.try_parse_json("body"))
        .withColumn("records", F.try_variant_get("json", path, "array<variant>"))
    )
    is_malformed = F.col("records").isNull() & (
        ~is_object("json") | is_present("json", path)
    )
    return parsed.withColumn("malformed", is_malformed).select(
        "response_id",
        "valid_from",
        "malformed",
        F.posexplode_outer("records").alias("pos", "record"),
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Decode and validate every record, as input for this module's `extract_*` functions.

    A record without a world is kept, with world 0 and an empty name. An outfit without a leader
    keeps its labels but has all numeric fields set to zero, so its member counts as unaffiliated.
    Any JSON type mismatch or invalid number marks the whole response as `voided`.
    """
    has_world = F.col("world_id") != ""
    has_leader = F.col("leader_character_id") != ""
    should_parse = dict.fromkeys(OUTFIT_NUMERIC_FIELDS, has_leader) | {
        "world_id": has_world
    }
    numeric_cols = {
        name: F.when(
            should_parse.get(name, F.lit(True)), try_parse_bigint(F.col(name))
        ).otherwise(0)
        for name in (*OUTFIT_NUMERIC_FIELDS, *CHARACTER_NUMERIC_FIELDS)
    }
    bad_number = F.coalesce(
        *[F.when(F.col(name).isNull(), f"bad_{name}") for name in numeric_cols]
    )
    # The rows are already partitioned by response, and a response is a single input row.
    response_window = Window.partitionBy("response_id")
    return (
        _flatten_records_to_strings(explode_responses(responses))
        .withColumns({"has_world": has_world, "has_leader": has_leader})
        .withColumns(
            numeric_cols | {"name": F.when(has_world, F.col("name")).otherwise("")}
        )
        .withColumn("bad_number", F.when(F.col("pos").isNotNull(), bad_number))
        .withColumn("malformed", F.max("malformed").over(response_window))
        .withColumn(
            "voided",
            F.col("malformed") | (F.count("bad_number").over(response_window) > 0),
        )
    )


def extract_profiles(decoded: DataFrame) -> DataFrame:
    """Return one flat profile per record of a valid response."""
    return _filter_valid_records(decoded).select(
        "response_id",
        "pos",
        "valid_from",
        "character_id",
        "name",
        "faction_id",
        "world_id",
        "outfit_id",
        "outfit_alias",
        "outfit_name",
    )


def extract_outfits(decoded: DataFrame) -> DataFrame:
    """Return all outfit fields for each record of a valid response."""
    created_at = from_epoch_seconds(F.when(F.col("has_leader"), F.col("time_created")))
    return _filter_valid_records(decoded).select(
        "response_id",
        "pos",
        "character_id",
        "outfit_id",
        F.col("outfit_alias").alias("alias"),
        F.col("outfit_name").alias("name"),
        "outfit_id_merged",
        "leader_character_id",
        "member_count",
        "time_created",
        created_at.alias("created_at"),
    )


def extract_profile_defects(decoded: DataFrame) -> DataFrame:
    """Return one row per `defect`, with a `voids` flag set if it invalidates the response.

    A malformed response has the single defect `bad_json`, at position -1. Otherwise a record can
    have `missing_world`, `missing_leader`, and `bad_<field>` for its first invalid numeric field.
    """
    pos = F.col("pos")
    is_malformed = F.col("malformed")
    record_defects = F.array(
        F.when(~F.col("has_world"), "missing_world"),
        F.when(F.col("has_outfit") & ~F.col("has_leader"), "missing_leader"),
        "bad_number",
    )
    response_defects = F.array(F.when(F.zeroifnull(pos) == 0, "bad_json"))
    defects = F.when(is_malformed, response_defects).when(
        pos.isNotNull(), record_defects
    )
    return decoded.select(
        "response_id",
        F.when(is_malformed, RESPONSE_LEVEL_POS).otherwise(pos).alias("pos"),
        F.explode(F.array_compact(defects)).alias("defect"),
    ).withColumn("voids", F.col("defect").startswith("bad_"))


def get_voided_responses(responses: DataFrame, decoded: DataFrame) -> DataFrame:
    """Return each voided response once, unchanged, with its first voiding defect as `reason`."""
    reasons = (
        extract_profile_defects(decoded)
        .filter("voids")
        .groupBy("response_id")
        .agg(F.min_by("defect", "pos").alias("reason"))
    )
    return responses.join(reasons, "response_id").dropDuplicates(["response_id"])


def prune_profiles(
    responses: DataFrame, drop_paths: Sequence[str] = PRUNED_FIELDS
) -> DataFrame:
    """Split responses into JSON records and remove the fields at the dotted `drop_paths`.

    Records are not validated, and unknown keys and numeric precision are preserved, so the result
    is suitable for archiving. `kept_keys` and `name_keys` list the remaining keys of the record and
    of its `name` object.
    """
    marker = uuid.uuid4().hex
    quoted = responses.withColumn("body", quote_numbers(F.col("body"), marker))
    records = explode_responses(quoted).filter(is_object("record"))
    pruned = F.col("kept")
    return records.withColumn(
        "kept", _drop_json_paths(F.col("record"), drop_paths)
    ).select(
        "response_id",
        "pos",
        unquote_numbers(F.to_json(pruned), marker).alias("record"),
        _join_sorted_keys(pruned).alias("kept_keys"),
        _join_sorted_keys(_as_map(F.try_element_at(pruned, F.lit("name")))).alias(
            "name_keys"
        ),
    )


def _flatten_records_to_strings(records: DataFrame) -> DataFrame:
    """Flatten records to strings, empty if absent, and flag JSON type mismatches as `malformed`."""
    extracted = records.withColumns(
        {
            "character": extract_fields("record", CHARACTER_NUMERIC_FIELDS),
            "names": extract_fields("record", ["first"], "$.name"),
            "outfit": extract_fields(
                "record", [*OUTFIT_NUMERIC_FIELDS, "alias", "name"], "$.outfit"
            ),
        }
    )
    character = F.col("character")
    names = F.col("names")
    outfit = F.col("outfit")
    fields = {
        **{name: character[name] for name in CHARACTER_NUMERIC_FIELDS},
        **{name: outfit[name] for name in OUTFIT_NUMERIC_FIELDS},
        "name": names["first"],
        "outfit_alias": outfit["alias"],
        "outfit_name": outfit["name"],
    }
    has_type_mismatch = (
        character.isNull()
        | (names.isNull() & is_present("record", "$.name"))
        | (outfit.isNull() & is_present("record", "$.outfit"))
        | any_non_string(fields.values())
    )
    return extracted.select(
        "response_id",
        "pos",
        "valid_from",
        (F.col("malformed") | (F.col("pos").isNotNull() & has_type_mismatch)).alias(
            "malformed"
        ),
        outfit.isNotNull().alias("has_outfit"),
        *[
            F.coalesce(text(value), F.lit("")).alias(name)
            for name, value in fields.items()
        ],
    )


def _filter_valid_records(decoded: DataFrame) -> DataFrame:
    return decoded.filter(~F.col("voided") & F.col("pos").isNotNull())


def _as_map(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string, variant>")


def _join_sorted_keys(mapping: Column) -> Column:
    return F.array_join(F.sort_array(F.map_keys(mapping)), ",")


def _drop_json_paths(value: Column, paths: Sequence[str]) -> Column:
    """Convert a JSON object to a map with `paths` removed. Return null for non-objects."""
    split_paths = [path.partition(".") for path in paths]
    drop_keys = [key for key, _, rest in split_paths if not rest]
    parent_keys = sorted({key for key, _, rest in split_paths if rest})

    def prune_nested(key: Column, child: Column) -> Column:
        pruned = []
        for parent in parent_keys:
            nested = _drop_json_paths(
                child, [rest for root, _, rest in split_paths if root == parent]
            )
            pruned.append(F.when(key == parent, F.to_variant_object(nested)))
        return F.coalesce(*pruned, child)

    filtered = F.map_filter(_as_map(value), lambda key, _: ~key.isin(drop_keys))
    return F.transform_values(filtered, prune_nested) if parent_keys else filtered
