"""Class counts and class-balancing sample weights for a binary label."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossrun.functions.outcomes import validate_label


class MissingClassError(ValueError):
    """Raised when a dataset that requires both classes is missing at least one."""


@dataclass(frozen=True)
class ClassBalance:
    """Positive and negative row counts for a binary label."""

    label: str
    positives: int
    negatives: int

    @classmethod
    def of(cls, df: DataFrame, label: str) -> ClassBalance:
        """Count the rows in each class. Labels other than 0 and 1 fail the job."""
        label_col = validate_label(label)
        return cls(
            label,
            *df.agg(F.count_if(label_col == 1), F.count_if(label_col == 0)).first(),
        )

    def require_both(self, split_name: str = "train") -> ClassBalance:
        """Raise if either class is missing, since training and evaluation need both."""
        if not (self.positives and self.negatives):
            raise MissingClassError(
                f"the {split_name} rows lack a class of {self.label}: "
                f"{self.positives} positives and {self.negatives} negatives"
            )
        return self

    @property
    def positive_weight(self) -> float:
        """The positive class weight that gives both classes the same total weight."""
        return self.negatives / max(self.positives, 1)

    def balanced_weight(self) -> Column:
        """Return sample weights that average 1 and give both classes the same total weight."""
        half_total = (self.positives + self.negatives) / 2
        class_count = F.when(F.col(self.label) == 1, self.positives).otherwise(
            self.negatives
        )
        return F.try_divide(F.lit(half_total), class_count)
