"""A layered order warehouse on PySpark: from CSV feeds to a star schema and its reports."""
