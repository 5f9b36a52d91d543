"""Population filters that select the deaths for a sheet by place, sex and age."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalsheets.codes import FEMALE, HOSPITAL_PLACE, MALE
from vitalsheets.functions.logic import all_of, any_of, null_as_false


@dataclass(frozen=True)
class Population:
    """Filter criteria for deaths. Criteria set to None are ignored.

    ``where`` is an additional SQL predicate on the ``cert`` columns, ``dir_place`` and ``age``.
    """

    places: tuple[str, ...] | None = None
    sex: int | None = None
    ages: range | None = None
    where: str | None = None

    def includes(self, age_col: str = "age") -> Column:
        """Build the filter condition on ``dir_place``, ``sex`` and the given age column."""
        conditions = []
        if self.places is not None:
            conditions.append(F.col("dir_place").isin(list(self.places)))
        if self.sex is not None:
            conditions.append(F.col("sex") == self.sex)
        if self.ages is not None:
            conditions.append(
                F.col(age_col).between(self.ages.start, self.ages.stop - 1)
            )
        if self.where is not None:
            conditions.append(F.expr(self.where))
        return all_of(conditions)


EVERYONE = Population()
DIED_IN_HOSPITAL = Population(places=(HOSPITAL_PLACE,))

# Working age runs from 16 up to the pension age (exclusive): 60 for men and 55 for women.
WORKING_AGE_MEN = Population(sex=MALE, ages=range(16, 60))
WORKING_AGE_WOMEN = Population(sex=FEMALE, ages=range(16, 55))
WORKING_AGE = (WORKING_AGE_MEN, WORKING_AGE_WOMEN)


def is_working_age(age_col: str = "age") -> Column:
    """Check whether the age is a working age for the row's ``sex``; false if either is unknown."""
    return null_as_false(
        any_of(population.includes(age_col) for population in WORKING_AGE)
    )
