"""DataFrame-to-DataFrame operators: current records and analyses, row-level
helpers, statistics, features, models, evaluation, the rating audit, exact
global ordering, noun extraction and batch inference."""
