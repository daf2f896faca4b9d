"""Machine learning models that replace or complement the count-based model.

Each job trains on data before a cutoff, saves the model under its `location`, generates predictions
from the saved model and evaluates them on later data.
"""
