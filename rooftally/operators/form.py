"""Option tables, default values and validation for the quote form."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.operators.fields import null_empty_text
from rooftally.operators.lookup import SizedTable, attach, store_with_size
from rooftally.operators.ranks import number_rows, running_totals
from rooftally.operators.reshape import alias_columns
from rooftally.schema import (
    AREA,
    BEDROOMS,
    CATEGORICAL_COLUMNS,
    DISTRICT,
    FLOORS,
    HOUSING_TYPE,
    LEGAL_PAPER,
    WARD,
)
from rooftally.settings import FormRules

CHOICE_COLUMNS = (HOUSING_TYPE, LEGAL_PAPER)


def known_wards(listings: DataFrame) -> DataFrame:
    """Return the distinct non-null (district, ward) pairs in the listings."""
    return listings.select(DISTRICT, WARD).dropna().distinct()


def district_ward_map(listings: DataFrame) -> DataFrame:
    """Return the districts and their wards, numbered in sorted order.

    A district with no known wards gets a single row with a null ward.
    """
    pairs = store_with_size(
        listings.select(DISTRICT, WARD).dropna(subset=DISTRICT).distinct()
    )
    has_ward = F.col(WARD).isNotNull()
    wards = (
        running_totals(pairs, [DISTRICT], WARD, has_ward.cast("int"))
        .filter(has_ward | (F.col("total") == 0))
        .withColumn("ward_no", F.when(has_ward, F.col("upto").cast("int")))
    )
    district_names = pairs.covering(pairs.frame.select(DISTRICT).distinct())
    districts = pairs.covering(number_rows(district_names, [], DISTRICT, "district_no"))
    return attach(wards, districts, [DISTRICT]).select(
        DISTRICT, WARD, "district_no", "ward_no"
    )


def category_domains(
    listings: DataFrame, columns: Sequence[str] = CHOICE_COLUMNS
) -> DataFrame:
    """Return the categories an encoder would learn from the listings, numbered in sorted order."""
    categories = (
        listings.unpivot([], list(columns), "cat_col", "category").dropna().distinct()
    )
    return number_rows(
        store_with_size(categories), ["cat_col"], "category", "choice_no"
    )


def fill_defaults(requests: DataFrame, rules: FormRules = FormRules()) -> DataFrame:
    """Fill missing values with the form defaults. Empty strings and a NaN area count as missing."""
    return null_empty_text(requests, CATEGORICAL_COLUMNS).fillna(rules.defaults)


def fill_default_counts(
    listings: DataFrame, rules: FormRules = FormRules()
) -> DataFrame:
    """Use the form defaults for floors and bedrooms that cleaning could not impute or round."""
    return listings.fillna({FLOORS: rules.floors, BEDROOMS: rules.bedrooms})


@dataclass(frozen=True)
class QuoteForm:
    """The allowed locations, housing types and legal statuses for a quote request."""

    wards: SizedTable
    types: SizedTable
    legal_papers: SizedTable
    rules: FormRules

    @classmethod
    def offering(
        cls,
        listings: DataFrame,
        lookups: Mapping[str, SizedTable],
        rules: FormRules = FormRules(),
    ) -> Self:
        """Build a form with locations from `listings` and other options from encoder `lookups`."""
        types, legal_papers = (
            lookups[name].covering(lookups[name].frame.select(name))
            for name in CHOICE_COLUMNS
        )
        return cls(store_with_size(known_wards(listings)), types, legal_papers, rules)

    def complete(self, requests: DataFrame) -> DataFrame:
        """Fill in the defaults, and add a flag per check and `is_valid`. No request is dropped."""
        df = fill_defaults(requests, self.rules)
        choices_by_flag = {
            "location_ok": self.wards,
            "type_ok": self.types,
            "legal_ok": self.legal_papers,
        }
        for flag, choices in choices_by_flag.items():
            flag_lookup = choices.covering(choices.frame.withColumn(flag, F.lit(True)))
            df = attach(df, flag_lookup, choices.frame.columns)
        size_ok = (F.col(AREA) >= self.rules.min_area) & (
            F.col(FLOORS) >= self.rules.min_floors
        )
        flags = {
            **{flag: F.isnotnull(flag) for flag in choices_by_flag},
            "size_ok": size_ok,
        }
        is_valid = reduce(operator.and_, flags.values())
        return df.select(
            *requests.columns, *alias_columns({**flags, "is_valid": is_valid})
        )

    def every_choice(self) -> DataFrame:
        """Generate a default-sized request per combination of ward, housing type and legal status.

        Each ward row is exploded by option number, then joined to the option values.
        """
        requests = self.wards.frame
        requests = requests.repartition(
            requests.sparkSession.sparkContext.defaultParallelism
        )
        for name, choices in zip(CHOICE_COLUMNS, (self.types, self.legal_papers)):
            choice_lookup = choices.covering(
                number_rows(choices, [], name, "choice_no")
            )
            choice_numbers = F.explode(F.sequence(F.lit(0), F.lit(choices.rows)))
            requests = requests.withColumn("choice_no", choice_numbers).filter(
                "choice_no > 0"
            )
            requests = attach(requests, choice_lookup, ["choice_no"]).drop("choice_no")
        defaults = {name: F.lit(value) for name, value in self.rules.defaults.items()}
        return requests.withColumns(defaults)
