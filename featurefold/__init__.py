"""featurefold: distributed feature engineering and cross-validated modelling on Spark.

The library turns tables of campaigns (categorical, numeric and HTML columns) into features,
assigns cross-validation folds, trains and evaluates MLlib models, and turns scores into labels.

Subpackages:

- ``sources``: readers and writers of campaign, score and importance tables.
- ``functions``: column expressions (ranges, bins, crosses, text cleaning and statistics).
- ``operators``: DataFrame operators (encoders, group statistics, ranks, folds, term vectors,
  models, evaluation, feature importance) and the distributed running-sum primitive they share.
- ``plans``: the campaign jobs that wire the operators to the campaign tables.
"""

__version__ = "0.1.0"
