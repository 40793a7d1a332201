"""PII tagging and masking, and high-value customer flagging.

Masking is not access control: anyone who can read the files can read the raw values. Deployments must
deny masked readers access to the underlying tables and expose only the masked views.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.algorithms.ranking import exact_percentile
from aislewise.schemas import PERSONAL_COLUMNS

# The tag on PII columns, the role that may not read them, and the placeholder that role sees instead.
PII_TAG = {"pii": "true"}
MASKED_ROLE = "marketing_role"
MASK = "****"

# A reader's roles: either a fixed list for all rows or a per-row array column.
Roles = Sequence[str] | Column


def tag_columns(
    df: DataFrame,
    columns: Sequence[str] = PERSONAL_COLUMNS,
    tags: Mapping[str, str] = PII_TAG,
) -> DataFrame:
    """Add tags to the columns' metadata, which Parquet stores with the table."""
    schema = df.schema
    return df.withColumns(
        {
            name: F.col(name).alias(name, metadata={**schema[name].metadata, **tags})
            for name in columns
        }
    )


def tagged_columns(df: DataFrame, tags: Mapping[str, str] = PII_TAG) -> list[str]:
    """Return the names of the columns whose metadata contains all of ``tags``."""
    return [field.name for field in df.schema if tags.items() <= field.metadata.items()]


def is_masked_reader(roles: Roles) -> Column:
    """Return whether ``roles`` includes ``MASKED_ROLE``. A reader with no roles is not masked."""
    if isinstance(roles, str):
        raise TypeError("roles are a list of names, not one name")
    if isinstance(roles, Column):
        return F.coalesce(F.array_contains(roles, MASKED_ROLE), F.lit(False))
    return F.lit(MASKED_ROLE in roles)


def mask_pii(value: Column, roles: Roles) -> Column:
    """Mask ``value`` according to ``roles``. Nulls are masked too, to avoid revealing which values are missing."""
    return F.when(is_masked_reader(roles), MASK).otherwise(value)


def get_pii_columns(df: DataFrame) -> list[str]:
    """Return the columns to mask: tagged columns, plus known PII columns even if their tag was lost."""
    pii_columns = {*tagged_columns(df), *PERSONAL_COLUMNS}
    return [name for name in df.columns if name in pii_columns]


def masked_view(df: DataFrame, roles: Roles) -> DataFrame:
    """Mask PII columns according to ``roles``, preserving column tags."""
    pii_columns = get_pii_columns(df)
    return df.select(
        *(
            (
                mask_pii(F.col(field.name).cast("string"), roles).alias(
                    field.name, metadata=field.metadata
                )
                if field.name in pii_columns
                else field.name
            )
            for field in df.schema
        )
    )


def flag_high_value(
    profiles: DataFrame, quantile: float = 0.9, *, exact: bool = False
) -> DataFrame:
    """Add or overwrite ``is_high_value``: true if ``ltv_score`` is at or above the quantile, null if it is null."""
    if exact:
        threshold = exact_percentile(profiles, "ltv_score", quantile)
    else:
        # The approximate percentile depends on sketch merge order, so collect it once and use it for all rows.
        estimate = profiles.agg(
            F.percentile_approx("ltv_score", quantile, 10_000)
        ).first()[0]
        threshold = F.lit(estimate).cast("double")
    return profiles.withColumn("is_high_value", F.col("ltv_score") >= threshold)


def govern_profiles(profiles: DataFrame, *, exact: bool = False) -> DataFrame:
    """Prepare profiles for storage by tagging PII and flagging high-value customers. Values are not masked."""
    return tag_columns(flag_high_value(profiles, exact=exact))
