"""NumPy image kernels, Arrow image columns and PNG encoding used inside Spark tasks."""
