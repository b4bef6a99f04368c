"""glyphkit: Spark jobs for labelled grapheme image datasets and the experiments run on them.

The package turns wide pixel tables into packed, cleaned and labelled image tables; profiles the
categorical and Unicode structure of label tables; scores and reshapes model predictions; and turns
parameter grids, epoch histories and run logs into queryable result tables.  Every operator takes
and returns Spark DataFrames; per-image numeric work runs in NumPy over Arrow batches on executors.
"""

HEADS = ("grapheme_root", "vowel_diacritic", "consonant_diacritic")
LABEL_COLUMNS = HEADS + ("grapheme",)

__all__ = ["HEADS", "LABEL_COLUMNS"]
