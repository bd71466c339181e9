"""Wind forces from the officers' remarks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .feed import base_records

# Names of the wind and their force on the Beaufort scale.
BEAUFORT = {
    "calm": 0, "light air": 1, "light breeze": 2, "gentle breeze": 3, "moderate breeze": 4, "fresh breeze": 5,
    "strong breeze": 6, "near gale": 7, "gale": 8, "strong gale": 9, "storm": 10, "violent storm": 11, "hurricane": 12,
}
SPACE = r"[\s\x1c-\x1f\x85\p{Z}]+"
LETTER = r"[\p{L}\p{M}]"


def wind_forces(obs: DataFrame) -> DataFrame:
    """``RecID, n_named, min_force, max_force`` of the records whose remarks name a wind.

    A name counts as whole words in any case, with a plural ``s`` or without,
    and white space only between its words.  A name inside a longer one
    (``gale`` in ``strong gale``) does not count.
    """
    # A search from left to right meets the longer name first, as all longer names end in the shorter one.
    names = "|".join(name.replace(" ", SPACE) for name in BEAUFORT)
    found = F.regexp_extract_all(F.lower("Remarks"), F.lit(f"(?<!{LETTER})({names})s?(?!{LETTER})"), F.lit(1))
    force = F.create_map(*[F.lit(x) for pair in BEAUFORT.items() for x in pair])
    forces = F.transform(found, lambda name: force[F.regexp_replace(name, SPACE, " ")])
    return base_records(obs.select("RecID", "Remarks")).select("RecID", forces.alias("forces")).where(
        F.size("forces") > 0).select(
        "RecID", F.size("forces").cast("bigint").alias("n_named"),
        F.array_min("forces").alias("min_force"), F.array_max("forces").alias("max_force"))
