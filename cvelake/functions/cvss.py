"""CVSS versions, and the metrics in vectors like `CVSS:3.1/AV:N/AC:L`.

Pieces are separated by `/` and split at their first `:`. Key and value are trimmed, and the last
piece with a key wins. Keys are case-sensitive, except in version 4.
"""

from cvelake.functions.sql import literal, literals, lookup

VERSION_TO_FAMILY = {
    "CVSS 2.0": "v2",
    "CVSS 3.0": "v3",
    "CVSS 3.1": "v3",
    "CVSS 4.0": "v4",
}
FAMILIES = ("v2", "v3", "v4")
SEVERITIES = ("CRITICAL", "HIGH", "MEDIUM", "LOW")

# Metric keys from the CVSS specifications, grouped by column prefix; base metrics come first.
METRIC_GROUPS = {
    "v2": {"cvss_v2_": ("AV", "AC", "Au", "C", "I", "A")},
    "v3": {
        "cvss_v3_base_": ("AV", "AC", "PR", "UI", "S", "C", "I", "A"),
        "cvss_v3_temp_": ("E", "RL", "RC"),
        "cvss_v3_env_": (
            "CR",
            "IR",
            "AR",
            "MAV",
            "MAC",
            "MPR",
            "MUI",
            "MS",
            "MC",
            "MI",
            "MA",
        ),
    },
    "v4": {"cvss_v4_": ("AV", "AT", "AC", "VC", "VI", "VA", "SC", "SI", "SA")},
}

_OPTIONAL_WHITESPACE = r"\p{IsWhite_Space}*+"
_PADDED_KEY_PATTERN = literal(
    rf"{_OPTIONAL_WHITESPACE}(?:(/){_OPTIONAL_WHITESPACE}(?:([^/:]*?){_OPTIONAL_WHITESPACE}(:){_OPTIONAL_WHITESPACE})?|\z)"
)
_COMPONENT_PATTERN = literal("/([^/:]*):([^/]*)")

# Defines the `pieces` column read by the functions below: `cvss_vector` as `/key:value/key:value`, with
# keys and values trimmed. Most vectors have no whitespace and skip the expensive regex replacement.
VECTOR_COMPONENTS_EXPR = (
    f"if(cvss_vector RLIKE '[^!-~]', regexp_replace('/' || cvss_vector, {_PADDED_KEY_PATTERN}, '$1$2$3'), '/' || cvss_vector)"
    " AS pieces"
)


def get_version_family(version: str) -> str:
    """Map a version to `v2`, `v3` or `v4` by exact match, or to null if it is unknown."""
    return lookup(version, VERSION_TO_FAMILY)


def is_in_family(version: str, *families: str) -> str:
    """Build a plain `IN` predicate, which can be pushed down to a Parquet scan."""
    versions = [
        name for name, family in VERSION_TO_FAMILY.items() if family in families
    ]
    return f"{version} IN ({literals(versions)})"


def extract_metric(family: str, key: str) -> str:
    """Extract a metric's value from the `pieces` column, or null if the metric is missing."""
    if family == "v4":
        return (
            f"try_element_at(regexp_extract_all(pieces, '/(?i){key}:([^/]*)', 1), -1)"
        )
    return f"if(contains(pieces, '/{key}:'), substring_index(substring_index(pieces, '/{key}:', -1), '/', 1), NULL)"


def all_metric_exprs(family: str) -> dict[str, str]:
    """Map column names to expressions for every known metric of a version family."""
    return {
        prefix + key.lower(): extract_metric(family, key)
        for prefix, keys in METRIC_GROUPS[family].items()
        for key in keys
    }


def base_metric_exprs(family: str) -> dict[str, str]:
    """Map column names to expressions for the base metrics stored in the family's fact table."""
    prefix, keys = next(iter(METRIC_GROUPS[family].items()))
    return {prefix + key.lower(): extract_metric(family, key) for key in keys}


def extract_component_keys(family_col: str) -> str:
    """Extract the key of every `key:value` component, lowercased when `family_col` is v4."""
    return f"regexp_extract_all(if({family_col} = 'v4', lower(pieces), pieces), {_COMPONENT_PATTERN}, 1)"


def extract_component_values() -> str:
    return f"regexp_extract_all(pieces, {_COMPONENT_PATTERN}, 2)"


def metric_name(family_col: str, key_col: str) -> str:
    """Return the column name for a component key, or null for an unknown key in versions 2 and 3."""
    when_clauses = " ".join(
        f"WHEN {family_col} = '{family}' AND {key_col} IN ({literals(keys)}) THEN '{prefix}'"
        for family in ("v2", "v3")
        for prefix, keys in METRIC_GROUPS[family].items()
    )
    return f"CASE {when_clauses} WHEN {family_col} = 'v4' THEN 'cvss_v4_' END || lower({key_col})"
