"""DuckDB reference queries for ``foldbook.plans.folds``."""

FOLD_COLUMN_CHECK = """
SELECT f.fold,
    (SELECT count(*) FROM training_rows t WHERE t.fold = f.fold) AS validation_rows,
    (SELECT count(*) FROM training_rows t WHERE t.fold IN (0, 1, 2) AND t.fold <> f.fold) AS train_rows,
    (SELECT count(*) FROM training_rows t WHERE t.fold IS NULL OR t.fold NOT IN (0, 1, 2)) AS rejected_rows,
    EXISTS (FROM training_rows t WHERE t.fold = f.fold)
        AND EXISTS (FROM training_rows t WHERE t.fold IN (0, 1, 2) AND t.fold <> f.fold) AS is_usable
FROM (VALUES (0), (1), (2)) f(fold)"""

FOLD_LABEL_COVERAGE = """
SELECT side AS fold, y_class AS label, count(*) FILTER (t.fold = side) AS validation_rows,
    count(*) FILTER (t.fold <> side) AS train_rows,
    validation_rows / nullif(sum(validation_rows) OVER (PARTITION BY side), 0) AS validation_share,
    validation_rows > 0 AND train_rows > 0 AS is_covered
FROM (SELECT *, unnest([0, 1, 2]) AS side FROM training_rows WHERE fold IN (0, 1, 2) AND isfinite(y_class)) t
GROUP BY side, y_class"""

FOLD_ASSIGN_BY_ACCOUNT = """
SELECT row_id, account_id, (('0x' || md5(coalesce(account_id, row_id)::VARCHAR)[:8])::BIGINT % 3)::INT AS fold
FROM training_rows"""
