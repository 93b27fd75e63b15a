"""Finding customers who are registered more than once.

Registrations are linked by tax id, or by phone and name.  Names may differ by two typing errors.
They are compared only where they share a phone and a piece: of a name cut in three, two errors leave
one piece whole, at most two letters from its place.  Links carry over, so linked registrations are
one customer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesfact.functions.text import bare_letters
from salesfact.operators.components import connected_components
from salesfact.operators.lineage import materialize

# Digits that a tax id or phone has at least; shorter ones are as good as missing.
LEAST_DIGITS = 8
# Single-letter errors between names of one person.
NAME_ERRORS = 2
WALK_IN = 1


def _digits(text: Column) -> Column:
    """Only the digits, without leading zeros; null if they are too few."""
    digits = F.regexp_replace(F.regexp_replace(text, "[^0-9]", ""), "^0+", "")
    return F.when(F.length(digits) >= LEAST_DIGITS, digits)


def registrations(customers: DataFrame, signups: DataFrame) -> DataFrame:
    """Registered customers but the walk-in one, and sign-ups, in one form: who, name, tax_id, phones."""
    def form(df: DataFrame, source: str, code: str, name: str, tax: str, phones: list[str]) -> DataFrame:
        bare = bare_letters(F.col(name))
        return df.select(
            F.struct(F.lit(source).alias("source"), F.col(code).alias("code")).alias("who"),
            F.when(bare != "", bare).alias("name"), _digits(F.col(tax)).alias("tax_id"),
            F.array(*[_digits(F.col(p)) for p in phones]).alias("phones"))

    return form(customers.where(F.col("CLIENCODIGO") != WALK_IN), "erp", "CLIENCODIGO", "CLIENNOME", "CLIENCNPJCPF",
                ["CLIENFONECOMERCIAL", "CLIENFONECELULAR"]).unionByName(
        form(signups, "signup", "CADASTRO", "NOME", "CNPJCPF", ["FONE"]))


def _to_first(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Links (u, v) from each row of (who, keys) to the first one with equal keys."""
    first = rows.groupBy(*keys).agg(F.min("who").alias("v"))
    return rows.join(first, keys).where("who <> v").select(F.col("who").alias("u"), "v")


def _pieces(size: str, shift: str) -> str:
    """SQL for the three pieces of a name of ``size`` letters, moved by ``shift`` letters."""
    return (f"transform(sequence(0, {NAME_ERRORS}), i -> struct({size} as size, i as piece, "
            f"substring(name, cast(i * {size} div {NAME_ERRORS + 1} + 1 + {shift} as int), "
            f"cast((i + 1) * {size} div {NAME_ERRORS + 1} - i * {size} div {NAME_ERRORS + 1} as int)) as text))")


def similar_names(names: DataFrame) -> DataFrame:
    """Pairs (u, v) of distinct (phone, name, who) that share a phone and have names alike."""
    shared = names.groupBy("phone").count().where("count > 1").select("phone")
    names = names.join(shared, "phone")
    e = NAME_ERRORS
    own = names.select("phone", "name", "who", F.explode(F.expr(_pieces("length(name)", "0"))).alias("part"))
    # A name of the same length or up to two letters more may have any of these pieces.
    longer = names.select("phone", F.col("name").alias("other"), F.col("who").alias("v"), F.explode(F.expr(
        f"array_distinct(flatten(flatten(transform(sequence(0, {e}), less -> transform(sequence(-{e}, {e}), "
        f"shift -> {_pieces('(length(name) - less)', 'shift')})))))")).alias("part"))
    return (own.join(longer, ["phone", "part"])
            .where((F.length("name") < F.length("other")) | (F.length("name") == F.length("other"))
                   & (F.col("name") < F.col("other")))
            .where(F.levenshtein("name", "other", NAME_ERRORS) >= 0)
            .select(F.col("who").alias("u"), "v").distinct())


def duplicate_customers(customers: DataFrame, signups: DataFrame) -> DataFrame:
    """Every registration of a customer who has at least two, with the customer's first one.

    The register goes before sign-ups, and lower codes go first.  Missing tax ids, phones and names
    match nothing.
    """
    people = materialize(registrations(customers, signups), "registrations")
    by_phone = people.where("name is not null").select(
        "who", "name", F.explode(F.array_distinct("phones")).alias("phone")).where("phone is not null")
    names = by_phone.groupBy("phone", "name").agg(F.min("who").alias("who"))
    links = reduce(DataFrame.unionByName, [
        _to_first(people.where("tax_id is not null").select("who", "tax_id"), ["tax_id"]),
        _to_first(by_phone, ["phone", "name"]), similar_names(names)])
    members = connected_components(links)
    members = members.unionByName(members.select(F.col("v").alias("u"), "v").distinct())
    counts = members.groupBy("v").agg(F.count(F.lit(1)).alias("registrations"))
    return members.join(counts, "v").select(
        F.col("u.source").alias("source"), F.col("u.code").alias("code"), F.col("v.source").alias("first_source"),
        F.col("v.code").alias("first_code"), "registrations")
