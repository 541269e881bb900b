"""Operations that turn raw web text into training data for language models.

Each module holds one operation as a function from DataFrame to DataFrame,
and beside it a job of the signature ``(spark, source_dir)`` that applies it
to a whole table of the source folder.
"""
