"""Decision trees, forests and boosting, trained the same way on one table or many, of any size.

Rows are binned once (``binning``). Each tree level then takes a single histogram aggregation across all trees, folds,
classes and datasets (``nodes``). All sums are integers and all randomness is hash-based, so a model does not depend
on row order or partitioning.
"""
