"""What each borrower owes in all, also where the name was keyed with small differences."""

from __future__ import annotations

from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.parsing import to_double
from loanscope.operators.components import connected_components
from loanscope.sources.tables import materialize

#: Insertions, deletions and replacements by which two spellings of a name may differ.
MOST_EDITS = 2
#: Names born on one day up to which all are compared with each other.
FEW_NAMES = 100


def similar_names(people: DataFrame, few: int = FEW_NAMES) -> DataFrame:
    """Links ``(a, b)`` between ``people`` (id, born, name; no two alike) with equal birth dates and nearly equal names.

    On days with more than ``few`` names only those are compared that become equal when
    up to two characters are left out of each. All spellings within two edits do, so
    both ways find the same links, and a crowded day makes no comparison of all pairs.
    """

    @F.pandas_udf("array<string>")
    def shortened(names: pd.Series) -> pd.Series:
        def variants(name: str) -> list[str]:
            found = {name}
            for n in range(1, min(MOST_EDITS, len(name)) + 1):
                for places in combinations(range(len(name)), n):
                    found.add("".join(c for i, c in enumerate(name) if i not in places))
            return list(found)

        return names.map(variants)

    crowds = people.groupBy("born").agg(F.count(F.lit(1)).alias("_n"))
    sized = people.join(crowds, "born")
    quiet, crowded = sized.where(F.col("_n") <= few), sized.where(F.col("_n") > few)
    keyed = quiet.select("id", "born", "name", F.lit(0).cast("long").alias("key")).unionByName(
        crowded.select("id", "born", "name", F.explode(shortened("name")).alias("_v")).select("id", "born", "name", F.xxhash64("_v").alias("key"))
    )
    left, right = keyed.alias("l"), keyed.alias("r")
    same_key = (F.col("l.born") == F.col("r.born")) & (F.col("l.key") == F.col("r.key")) & (F.col("l.id") < F.col("r.id"))
    near = F.levenshtein(F.col("l.name"), F.col("r.name"), MOST_EDITS) >= 0
    return left.join(right, same_key).where(near).select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct()


def borrower_exposure(clean_register: DataFrame, ledger: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per borrower: ``(borrower_id, loans, n_loans, outstanding, max_risk_score)``.

    ``clean_register`` has one row per loan with cleaned names. Loans have one borrower
    if their birth dates are equal and their names nearly so, also by way of other
    loans; a loan without either stands alone. Each loan owes its last valid balance in
    sheet order.
    """
    loans = materialize(clean_register.select(F.col("numeroCredito").alias("loan"), F.col("fechaNacimiento").alias("born"), F.col("nombreCliente").alias("name")))
    people = materialize(loans.where("born IS NOT NULL AND name IS NOT NULL").select("born", "name").distinct().withColumn("id", F.monotonically_increasing_id()))
    groups = connected_components(similar_names(people))
    person = people.join(groups, people["id"] == groups["node"], "left").select("born", "name", F.coalesce("component", "id").alias("person"))

    balance = to_double("saldoCapitalActual", ledger.schema["saldoCapitalActual"].dataType)
    owed = ledger.select(F.col("credito").alias("loan"), "row_seq", balance.alias("balance")).where("balance IS NOT NULL").groupBy("loan").agg(F.max_by("balance", "row_seq").alias("owed"))
    risk = scores.select(F.col("credito").alias("loan"), "risk_score")
    full = loans.join(person, ["born", "name"], "left").join(owed, "loan", "left").join(risk, "loan", "left")
    alone = F.when(F.col("person").isNull(), F.col("loan"))
    return full.groupBy("person", alone.alias("_alone")).agg(
        F.min("loan").alias("borrower_id"), F.array_sort(F.collect_list("loan")).alias("loans"), F.count(F.lit(1)).alias("n_loans"),
        F.sum(F.coalesce("owed", F.lit(0.0))).alias("outstanding"), F.max("risk_score").alias("max_risk_score"),
    ).drop("person", "_alone")
