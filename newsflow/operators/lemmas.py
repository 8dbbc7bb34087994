"""Build the lemma table from a dictionary of nouns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    left,
    length,
    lit,
    struct,
    when,
)

# English pluralization rules as (singular suffix, plural suffix) pairs.
PLURAL_RULES = (
    ("", "s"),
    ("s", "ses"),
    ("x", "xes"),
    ("z", "zes"),
    ("ch", "ches"),
    ("sh", "shes"),
    ("man", "men"),
    ("y", "ies"),
)


def build_lemma_table(
    nouns: DataFrame, rules: Sequence[tuple[str, str]] = PLURAL_RULES
) -> DataFrame:
    """Build a ``(form, lemma, candidates)`` table from ``(noun, irregular_form)`` rows.

    Each noun generates its irregular form and one form per matching rule. ``candidates`` counts the nouns that
    generate a form. The shortest of them is chosen as the lemma, with ties broken by code point order.
    """
    noun = col("noun")
    regular_forms = [
        when(
            noun.endswith(suffix),
            concat(left(noun, length(noun) - len(suffix)), lit(plural_suffix)),
        )
        for suffix, plural_suffix in rules
    ]
    noun_forms = nouns.select(
        noun, explode(array("irregular_form", *regular_forms)).alias("form")
    )
    return (
        noun_forms.filter(col("form").isNotNull())
        .distinct()
        .groupBy("form")
        .agg(
            F.min(struct(length(noun), noun))["noun"].alias("lemma"),
            count("*").cast("int").alias("candidates"),
        )
    )
