"""Keyword rules for filtering jobs by title."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, concat, lit, when

from vacancylens.functions.columns import any_of


@dataclass(frozen=True)
class TitleRule:
    """A rule that matches titles containing at least one ``include`` term and no ``exclude`` term.

    Terms are case-sensitive substrings that also match inside words, or regular expressions if ``regex`` is set.
    """

    include: Sequence[str]
    exclude: Sequence[str] = ()
    regex: bool = False

    def __post_init__(self) -> None:
        for name in ("include", "exclude"):
            terms = getattr(self, name)
            if isinstance(terms, str):
                raise TypeError(f"{name} takes a list of terms, not one string")
            object.__setattr__(self, name, tuple(dict.fromkeys(terms)))

    def has_term(self, title: Column, term: str) -> Column:
        return title.rlike(term) if self.regex else title.contains(term)

    def wanted(self, title: Column) -> Column:
        return any_of(self.has_term(title, term) for term in self.include)

    def unwanted(self, title: Column) -> Column:
        return any_of(self.has_term(title, term) for term in self.exclude)

    def matches(self, title: Column) -> Column:
        """Check whether the title matches the rule. Never true for a null title."""
        return self.wanted(title) & ~self.unwanted(title)

    def terms_in(self, title: Column, terms: Sequence[str]) -> Column:
        """Return an array of the ``terms`` found in the title."""
        return _matching_names({term: self.has_term(title, term) for term in terms})


# Default rule: include software and data roles, exclude academic and student roles.
SOFTWARE_JOBS = TitleRule(
    include=(
        "data scien",
        "data engineer",
        "software develop",
        "software engineer",
        "research engineer",
        "bioinformatic",
    ),
    exclude=("fellow", "lecturer", "student", "tutor", "profess"),
)


def _matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions. Avoids lambdas, which would disable codegen for the whole projection."""
    empty_array = array().cast("array<string>")
    return concat(
        empty_array,
        *(
            when(condition, lit([name])).otherwise(empty_array)
            for name, condition in conditions.items()
        ),
    )
