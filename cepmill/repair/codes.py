"""Corrections and fallbacks for codes that are mistyped, missing or not in the dimension."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    last,
    length,
    lit,
    overlay,
    posexplode,
    reverse,
    sequence,
    size,
    struct,
    when,
)

from cepmill.functions.codes import (
    CODE_LENGTH,
    is_well_formed,
    extract_codes,
    get_sector,
)
from cepmill.operators.codes import count_rows_by_code, distinct_codes, with_clean_code
from cepmill.operators.resolve import get_unresolved_invalid_codes
from cepmill.scratch import materialize
from cepmill.skew.joins import LookupTable
from cepmill.skew.limits import repartition_for_parallelism
from cepmill.skew.ranking import top_per_key


def suggest_corrections(
    invalid: DataFrame,
    addresses: DataFrame,
    source: DataFrame,
    column: str,
    top_n: int = 3,
) -> DataFrame:
    """Return the `top_n` stored codes one edit from each invalid code, ranked by source `uses`.

    An edit is a digit substitution or an adjacent transposition. A code has at most 79 such
    variants, so they are enumerated and equi-joined instead of found by similarity search.
    """
    code, pos = col("zipcode"), col("pos")
    swapped_pair = reverse(code.substr(pos, lit(2)))
    replacements = array(*(lit(str(digit)) for digit in range(10)), swapped_pair)
    edit_kind = when(length("replacement") == 1, "substitution").otherwise(
        "transposition"
    )
    variants = (
        repartition_for_parallelism(
            get_unresolved_invalid_codes(addresses, invalid), "zipcode"
        )
        .filter(is_well_formed(code))
        .withColumn("pos", explode(sequence(lit(1), lit(CODE_LENGTH))))
        .withColumn("replacement", explode(replacements))
        .withColumns(
            {"candidate": overlay(code, "replacement", pos), "edit_kind": edit_kind}
        )
        .filter(col("candidate") != code)
    )
    stored_codes = addresses.join(
        count_rows_by_code(source, column), "zipcode", "left"
    ).select(code.alias("candidate"), coalesce("source_rows", lit(0)).alias("uses"))
    candidates = LookupTable(stored_codes, "candidate").attach_to(variants, "inner")
    ranked = top_per_key(candidates, ["zipcode"], [desc("uses"), "candidate"], top_n)
    rank = col("rank").alias("candidate_rank")
    return ranked.select("zipcode", "candidate", rank, "edit_kind", "uses")


def recover_codes(
    deliveries: DataFrame, accounts: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Recover missing delivery codes from the delivery note, falling back to the account's code.

    Uses the first candidate that exists in `addresses`. `found_in` records its source: note,
    account or none.
    """
    stored_codes = LookupTable(
        addresses.select("zipcode", lit(True).alias("stored")), "zipcode"
    )
    account_codes = with_clean_code(accounts, "cep", "home_code").select(
        "account_id", "home_code"
    )
    deliveries_without_code = materialize(
        with_clean_code(deliveries, "postal_code")
        .filter(isnull("zipcode"))
        .select(
            "delivery_id",
            "account_id",
            extract_codes(coalesce("note", lit(""))).alias("mentions"),
        )
    )
    candidates = (
        LookupTable(account_codes, "account_id")
        .attach_to(deliveries_without_code)
        .select(
            "delivery_id",
            size("mentions").alias("mention_count"),
            posexplode(array_append("mentions", col("home_code"))).alias(
                "pos", "zipcode"
            ),
        )
    )
    found_in = when(col("pos") < col("mention_count"), "note").otherwise("account")
    matched_code = when(
        col("stored"), struct("pos", "zipcode", found_in.alias("found_in"))
    )
    return (
        stored_codes.attach_to(candidates)
        .groupBy("delivery_id")
        .agg(F.min(matched_code).alias("first"))
        .select("delivery_id", "first.zipcode", "first.found_in")
        .fillna({"found_in": "none"})
    )


def find_nearest_in_sector(
    source: DataFrame, column: str, addresses: DataFrame
) -> DataFrame:
    """Return the nearest stored code in the same sector for each source code with no address."""
    stored_codes = addresses.filter(is_well_formed(col("zipcode"))).select(
        "zipcode", struct(col("zipcode").alias("code"), "city", "state").alias("stored")
    )
    codes = distinct_codes(source, column).join(stored_codes, "zipcode", "full")
    # Window partitions stay small because a sector has at most 1,000 codes.
    sector_window = Window.partitionBy(get_sector(col("zipcode")))
    neighbours = {
        "below": last("stored", ignorenulls=True).over(
            sector_window.orderBy("zipcode")
        ),
        "above": last("stored", ignorenulls=True).over(
            sector_window.orderBy(desc("zipcode"))
        ),
    }

    def distance_to(neighbour: Column) -> Column:
        return F.abs(neighbour.code.cast("int") - col("zipcode").cast("int"))

    below, above = col("below"), col("above")
    nearest = when(
        below.isNull() | (distance_to(above) < distance_to(below)), above
    ).otherwise(below)
    return (
        codes.withColumns(neighbours)
        .filter(isnull("stored"))
        .select(
            "zipcode",
            nearest.code.alias("nearest_code"),
            distance_to(nearest).alias("gap"),
            nearest.city.alias("city"),
            nearest.state.alias("state"),
        )
    )
