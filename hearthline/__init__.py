"""Housing-market analytics on Apache Spark."""

from hearthline.datasets import DATASETS, LISTINGS, SOLD, Dataset
from hearthline.months import STUDY_MONTHS, MonthRange

__all__ = ["DATASETS", "LISTINGS", "SOLD", "STUDY_MONTHS", "Dataset", "MonthRange"]
