"""Entity resolution and fuzzy name matching for athletes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.analytics.performances import ATHLETE_KEY, HAS_KNOWN_COUNTRY
from markbook.functions.dates import compute_age
from markbook.functions.spelling import (
    strip_non_letters,
    compute_minhash_bands,
    trigrams,
    fold_case_and_accents,
)
from markbook.scaling.graph import connected_components
from markbook.scaling.joins import join_summary, find_matching_pairs
from markbook.scaling.partitioning import repartition_small_scan
from markbook.scaling.scratch import materialize, with_unique_id

PROFILE_KEY = [*ATHLETE_KEY, "nat_full"]

# With these LSH settings, names with Jaccard similarity 0.7 share a band 99.7% of the time.
MIN_SIMILARITY = 0.7
_BANDS, _ROWS_PER_BAND = 32, 5

_AFFIX_LENGTH = 5


def _filter_fuzzy_match_candidates(with_dob_df: DataFrame) -> DataFrame:
    """Keep profiles whose name may be within one edit of another with the same sex and birth date.

    Name prefixes and suffixes serve as blocking keys. A single edit cannot change both unless the
    name is short enough for them to overlap, so short names share an additional block.
    """
    blocking_keys_df = with_dob_df.selectExpr(
        "profile_no",
        f"""explode(array(
                xxhash64(sex, dob, 'start', left(folded, {_AFFIX_LENGTH})),
                xxhash64(sex, dob, 'end', right(folded, {_AFFIX_LENGTH})),
                if(length(folded) <= {2 * _AFFIX_LENGTH}, xxhash64(sex, dob), NULL))) AS block""",
    ).dropna()
    shared_blocks_df = blocking_keys_df.groupBy("block").count().where("count > 1")
    return with_dob_df.join(
        join_summary(blocking_keys_df, shared_blocks_df, ["block"], "left_semi"),
        "profile_no",
        "left_semi",
    )


def _build_match_groups(profiles_df: DataFrame) -> DataFrame:
    """Assign profiles to match groups. A group is one person if any member is an ``anchor``.

    Two names are within edit distance 1 if and only if substituting or inserting a wildcard gives
    them the same pattern. Grouping by these patterns avoids pairwise name comparisons.
    """
    named_df = profiles_df.where("folded != ''")
    fuzzy_groups_df = (
        _filter_fuzzy_match_candidates(named_df.dropna(subset="dob"))
        .withColumn("kept", F.expr("explode(sequence(0, length(folded)))"))
        .withColumn(
            "skipped", F.expr("explode(sequence(0, int(kept < length(folded))))")
        )
        .selectExpr(
            "profile_no",
            "sex",
            "dob",
            "xxhash64(left(folded, kept)) AS head",
            "xxhash64(substring(folded, kept + skipped + 1)) AS tail",
            "true AS anchor",
        )
    )
    exact_groups_df = named_df.where(HAS_KNOWN_COUNTRY).selectExpr(
        "profile_no", "sex", "folded", "nat_full", "dob IS NULL AS anchor"
    )
    return fuzzy_groups_df.unionByName(exact_groups_df, allowMissingColumns=True)


def _links(profiles_df: DataFrame) -> DataFrame:
    """Build edges linking each anchored match group's members to its lowest profile ID."""
    members_df = materialize(_build_match_groups(profiles_df))
    group_cols = [
        name for name in members_df.columns if name not in ("profile_no", "anchor")
    ]
    representatives_df = (
        members_df.groupBy(*group_cols)
        .agg(
            F.min("profile_no").alias("a"),
            F.expr("bool_or(anchor) AND count(*) > 1 AS links"),
        )
        .where("links")
    )
    return join_summary(members_df, representatives_df, group_cols).selectExpr(
        "a", "profile_no AS b"
    )


def resolve_athlete_identities(valid_df: DataFrame) -> DataFrame:
    """Map each profile (name, birth date, sex, country) to a canonical identity.

    Name matching ignores case, accents and non-letters. Profiles of the same sex are linked if they
    share a birth date and their names are within edit distance 1, or if they share a name and
    country and one has no birth date. Each connected component is one person, whose canonical
    profile is the one with the earliest birth date.
    """
    normalized_name = strip_non_letters(fold_case_and_accents(F.col("competitor")))
    distinct_df = valid_df.select(*PROFILE_KEY).distinct()
    profiles_df = with_unique_id(
        distinct_df.withColumn("folded", normalized_name), "profile_no"
    )
    components_df = connected_components(_links(profiles_df)).toDF(
        "profile_no", "person"
    )
    assigned_df = materialize(
        profiles_df.drop("folded").join(components_df, "profile_no", "left")
    )

    matched_df = assigned_df.dropna(subset="person")
    canonical_df = matched_df.groupBy("person").agg(
        F.expr(
            "min(struct(dob IS NULL AS undated, dob, competitor, nat_full)) AS head"
        ),
        F.count("*").alias("profiles"),
    )
    resolved_df = join_summary(matched_df, canonical_df, ["person"]).select(
        *PROFILE_KEY, "head.competitor", "head.dob", "head.nat_full", "profiles"
    )
    unmatched_df = assigned_df.where("person IS NULL").selectExpr(
        *PROFILE_KEY, "competitor", "dob", "nat_full", "1L"
    )
    output_cols = [
        *PROFILE_KEY,
        "person_name",
        "person_dob",
        "person_country",
        "profiles",
    ]
    return resolved_df.toDF(*output_cols).union(unmatched_df.toDF(*output_cols))


def canonicalize_athletes(valid_df: DataFrame) -> DataFrame:
    """Replace each performance's athlete name and birth date with the canonical values.

    Any athlete analysis can run on the result and will treat all spelling variants as one athlete.
    """
    performances_df = materialize(valid_df)
    canonical_cols = {"competitor": F.col("person_name"), "dob": F.col("person_dob")}
    return (
        join_summary(
            performances_df, resolve_athlete_identities(performances_df), PROFILE_KEY
        )
        .withColumns(canonical_cols)
        .withColumn("age_at_event", compute_age(F.col("date"), F.col("dob")))
        .select(*valid_df.columns)
    )


def find_similar_names(valid_df: DataFrame) -> DataFrame:
    """Find name pairs with high character trigram similarity within each sex and country.

    Candidates are generated with MinHash LSH and then verified, so ``similarity`` is the exact
    Jaccard index. Pairs with identical trigram sets are always found; other matches are found with
    high probability.
    """
    names_df = with_unique_id(
        valid_df.select("sex", "nat_full", "competitor")
        .distinct()
        .withColumn("grams", trigrams(strip_non_letters(F.lower("competitor")))),
        "name_no",
    ).where("size(grams) > 0")
    bands = compute_minhash_bands(F.col("grams"), _BANDS, _ROWS_PER_BAND).alias("bands")
    blocking_key = F.xxhash64("sex", "nat_full").alias("pool")
    hashed_df = materialize(
        repartition_small_scan(names_df).select("name_no", blocking_key, bands)
    )
    banded_df = hashed_df.withColumn("band", F.explode("bands"))
    buckets_df = banded_df.selectExpr("name_no", "band ^ pool AS bucket")
    candidates_df = find_matching_pairs(
        buckets_df, ["bucket"], F.expr("a_name_no < b_name_no")
    )

    def prefix_columns(prefix: str) -> DataFrame:
        return names_df.toDF(*(f"{prefix}_{column}" for column in names_df.columns))

    return (
        candidates_df.drop("bucket")
        .distinct()
        .join(prefix_columns("a"), "a_name_no")
        .join(prefix_columns("b"), "b_name_no")
        .where("a_sex = b_sex AND a_nat_full = b_nat_full")
        .selectExpr(
            "a_sex AS sex",
            "a_nat_full AS nat_full",
            "least(a_competitor, b_competitor) AS name_a",
            "greatest(a_competitor, b_competitor) AS name_b",
            """size(array_intersect(a_grams, b_grams)) / size(array_union(a_grams, b_grams))
               AS similarity""",
        )
        .where(F.col("similarity") >= MIN_SIMILARITY)
    )
