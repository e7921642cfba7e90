"""Experiment arm assignment.

``hash_arm`` is the default: the arm depends only on the user id text, so
it is the same in every run, on every engine and whatever the row order,
and a filter above it can still be pushed down (a ``rand()`` projection
blocks that).  ``random_arm`` keeps the original uniform-draw design, made
repeatable by seeding the draw from the user id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from onboardkit.config import ARM_BUCKETS, ARM_SALT, CONTROL, CONTROL_SHARE, TREATMENT


def arm_bucket(user_id: Column | str, salt: str = ARM_SALT,
               buckets: int = ARM_BUCKETS) -> Column:
    """First 8 hex digits of md5(salt + ':' + id), as an integer, modulo buckets."""
    uid = F.col(user_id) if isinstance(user_id, str) else user_id
    digest = F.md5(F.concat(F.lit(salt + ":"), uid))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def hash_arm(user_id: Column | str = "user_id", control_share: float = CONTROL_SHARE,
             salt: str = ARM_SALT, buckets: int = ARM_BUCKETS) -> Column:
    """'control' for the lowest ``control_share`` of hash buckets, else 'treatment'."""
    threshold = int(round(control_share * buckets))
    return F.when(arm_bucket(user_id, salt, buckets) < threshold, F.lit(CONTROL)) \
        .otherwise(F.lit(TREATMENT))


def uniform_draw(user_id: Column | str = "user_id", seed: int = 42) -> Column:
    """A per-user uniform draw in [0, 1), independent across users.

    It is a 53-bit value of a seeded 64-bit hash of the id, so it does not
    depend on partitioning or row order, unlike ``rand(seed)``.
    """
    uid = F.col(user_id) if isinstance(user_id, str) else user_id
    bits = F.shiftrightunsigned(F.xxhash64(uid, F.lit(seed)), 11)
    return bits.cast("double") / F.lit(float(1 << 53))


def random_arm(user_id: Column | str = "user_id", control_share: float = CONTROL_SHARE,
               seed: int = 42) -> Column:
    """'control' when the user's seeded uniform draw is at or below the share."""
    return F.when(uniform_draw(user_id, seed) <= control_share, F.lit(CONTROL)) \
        .otherwise(F.lit(TREATMENT))
