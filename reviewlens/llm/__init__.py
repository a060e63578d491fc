"""Operations for preparing language-model training text at scale.

Each module holds one operation as a function over DataFrames, plus the job
``job(spark, tables_dir)`` that applies it to a whole landed table.
"""
