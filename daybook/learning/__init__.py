"""Statistical models trained on accounting data.

Each model is a table of counts or averages, fitted by aggregation and applied with joins. Models
therefore scale with the number of counterparties, need no iteration and give reproducible results.
"""
