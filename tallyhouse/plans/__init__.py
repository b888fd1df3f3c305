"""The warehouse's data products: mart models, sales metrics, reports and checks."""
