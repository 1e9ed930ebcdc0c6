"""Positions that users may not see, by rules in which a missing value stands for any."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.columns import norm
from custodia.sources.tables import Tables

# What a rule can leave open. The firm is always given.
OPTIONAL = ("user_name", "location_code", "position_id")


def with_exclusion(positions: DataFrame, t: Tables, name: str = "exclude_position") -> DataFrame:
    """Add 1 for positions that a rule hides and 0 for the others.

    ``positions`` has firm_id, user_name, location_code and position_id (the largest of its group).
    User names compare without case and trailing blanks; a position without a user is hidden only
    by rules for every user. Each set of values that rules can give is one equi-join with distinct
    keys, so no row is repeated.
    """
    rules = t["visibility_rules"].withColumn("user_name", norm("user_name"))
    rows = positions.withColumn("_user", norm("user_name"))
    of_row = {"user_name": "_user", "location_code": "location_code", "position_id": "position_id"}
    hits = []
    for given in (g for n in range(len(OPTIONAL) + 1) for g in combinations(OPTIONAL, n)):
        hits.append(f"_hit{len(hits)}")
        fits = reduce(lambda a, b: a & b, [F.col(c).isNotNull() if c in given else F.col(c).isNull() for c in OPTIONAL])
        keys = rules.filter(fits).select("firm_id", *[F.col(c).alias(of_row[c]) for c in given]).distinct()
        rows = rows.join(keys.withColumn(hits[-1], F.lit(True)), ["firm_id", *[of_row[c] for c in given]], "left")
    hidden = reduce(or_, [F.col(h).isNotNull() for h in hits])
    return rows.select(*positions.columns, hidden.cast("int").alias(name))
