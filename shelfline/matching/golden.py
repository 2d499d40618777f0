"""Entity resolution: build one golden record per company by matching accounts on name, address and contact details.

No single field identifies a company: names repeat across cities, and neighbouring businesses can share a phone
number. Each match rule therefore requires two keys to agree. Rules use exact equality, so accounts are grouped
rather than compared pairwise, and cost stays linear even for large groups of similar accounts. Matches are
transitive, and each field of the golden record takes the non-null value from the most recently modified account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    isnotnull,
    length,
    lit,
    lower,
    max_by,
    nullif,
    overlay,
    regexp_replace,
    sequence,
    struct,
    substring,
    substring_index,
    when,
    xxhash64,
)

from shelfline.functions.numbers import to_integer, to_number
from shelfline.functions.retail import account_tier
from shelfline.functions.text import clean_id
from shelfline.matching.duplicates import (
    link_by_match_keys,
    alphanumeric_key,
    phone_key,
    site_key,
    with_clusters,
)
from shelfline.operators.columns import standardize
from shelfline.plans.accounts import ADDRESS_CLEANERS, TEXT_CLEANERS
from shelfline.plans.entities import current_accounts
from shelfline.scratch import store
from shelfline.sources.bronze import ACCOUNTS, Bronze

ADDRESS = tuple(f"Billing{part}" for part in ADDRESS_CLEANERS)
TEXT_FIELDS = ("Name", "Type", "Industry", "Phone", "Website", "OwnerId")
NUMBER_FIELDS = {"AnnualRevenue": to_number, "NumberOfEmployees": to_integer}

# Legal entity suffixes, which do not identify a company.
LEGAL_FORMS = ("co", "co-op", "corp", "gmbh", "inc", "llc", "ltd", "plc")

# Dummy values entered in required fields: sequential digits, a website without a domain, or an example domain.
PLACEHOLDER_PHONE = r"\A0?1234567(8(90?)?)?\z"
PLACEHOLDER_SITE = (
    r"\A([^.]*|\p{Punct}*|n\.a\.?|(example|none|test|unknown)\.(com|net|org))\z"
)

# Below this length, a one-letter difference is more likely a different name than a typo.
MIN_LENGTH_FOR_TYPOS = 8

# Two accounts match if they agree on both keys of any rule. "spelling" matches names with up to one typo.
MATCH_RULES = (
    ("spelling", "phone"),
    ("spelling", "site"),
    ("spelling", "city"),
    ("spelling", "street"),
    ("first_word", "phone"),
    ("first_word", "site"),
    ("phone", "site"),
)


def build_match_keys(accounts: DataFrame) -> DataFrame:
    """Build normalized match keys for each account. Missing values and placeholder contacts become null."""
    name = regexp_replace(
        lower("Name"), rf"[\s,]({'|'.join(LEGAL_FORMS)})\.?\z|\Athe\s+", ""
    )
    text_keys = {
        "name": name,
        "first_word": substring_index(name, " ", 1),
        "street": col("BillingStreet"),
        "city": col("BillingCity"),
    }
    phone = phone_key("Phone")
    site = site_key("Website")
    return accounts.select(
        "account_id",
        *(
            nullif(alphanumeric_key(text), lit("")).alias(key)
            for key, text in text_keys.items()
        ),
        when(~phone.rlike(PLACEHOLDER_PHONE), phone).alias("phone"),
        when(~site.rlike(PLACEHOLDER_SITE), site).alias("site"),
    )


def shared_name_variants(names: DataFrame) -> DataFrame:
    """Return (account_id, spelling) for the ``name`` variants that occur more than once.

    The variants are the name itself and each single-letter deletion, so two names share one if they differ by a
    deletion, substitution or transposition. Digits are never deleted, as ``store 12`` must not match ``store 13``.
    Variants are hashed to limit the shuffle size for long names.
    """
    name, pos = col("name"), col("at")
    past_end = length(name) + 1
    start_pos = when(length(name) >= MIN_LENGTH_FOR_TYPOS, 1).otherwise(past_end)
    variants = (
        names.withColumn("at", explode(sequence(start_pos, past_end)))
        .filter(~substring(name, pos, 1).between("0", "9"))
        .select(
            "account_id", xxhash64(overlay(name, lit(""), pos, 1)).alias("spelling")
        )
    )
    return variants.join(
        store(variants.groupBy("spelling").count().filter("count > 1")),
        "spelling",
        "left_semi",
    )


def matches(accounts: DataFrame) -> DataFrame:
    """Return edges (a, b) connecting exactly the accounts that match under any rule, directly or transitively."""
    match_keys = store(build_match_keys(accounts))
    with_variants = store(
        match_keys.join(shared_name_variants(match_keys), "account_id", "left")
    )
    return link_by_match_keys(
        with_variants, [concat(key_a, lit(" "), key_b) for key_a, key_b in MATCH_RULES]
    )


def match_accounts(accounts: DataFrame) -> DataFrame:
    """Clean the accounts and add ``golden_id``, the lowest account id in each cluster of matches."""
    cleaned = standardize(accounts, TEXT_CLEANERS | NUMBER_FIELDS)
    cleaned = standardize(cleaned, dict.fromkeys((*TEXT_FIELDS, *ADDRESS), clean_id))
    cleaned = store(
        cleaned.withColumn("Phone", when(phone_key("Phone").isNotNull(), col("Phone")))
    )
    return with_clusters(cleaned, matches(cleaned)).withColumnRenamed(
        "cluster_id", "golden_id"
    )


def build_golden_records(matched: DataFrame) -> DataFrame:
    """Merge the output of ``match_accounts`` into golden records, keeping the most complete address as a unit."""
    recency_cols = ("LastModifiedDate", "account_id")
    latest_values = [
        max_by(name, when(isnotnull(name), struct(*recency_cols))).alias(name)
        for name in (*TEXT_FIELDS, *NUMBER_FIELDS)
    ]
    address_completeness = sum(isnotnull(part).cast("int") for part in ADDRESS)
    merged = matched.groupBy("golden_id").agg(
        count("*").alias("source_accounts"),
        *latest_values,
        F.max("LastModifiedDate").alias("LastModifiedDate"),
        max_by(struct(*ADDRESS), struct(address_completeness, *recency_cols)).alias(
            "address"
        ),
    )
    tier = account_tier(col("AnnualRevenue"), col("NumberOfEmployees"))
    return merged.select("*", "address.*", tier.alias("account_tier")).drop("address")


def account_golden_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one golden record per company from the current accounts, with its number of source accounts."""
    return build_golden_records(_match_current_accounts(Bronze(spark, data_dir)))


def account_golden_id_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each current account to its golden record, for restating sales and owners by company."""
    matched = _match_current_accounts(Bronze(spark, data_dir))
    return matched.select(
        "account_id", "golden_id", col("cluster_size").alias("source_accounts")
    )


def _match_current_accounts(bronze: Bronze) -> DataFrame:
    columns = (*TEXT_FIELDS, *ADDRESS, *NUMBER_FIELDS, "LastModifiedDate")
    return match_accounts(current_accounts(bronze.read(ACCOUNTS), *columns))
