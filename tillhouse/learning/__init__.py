"""Machine learning models trained on the order history.

Each job takes `(spark, data_dir)`, trains on historical data, saves the model as a table in the lake's `models`
layer, and scores with the saved model. The `train_*` and `predict_*` steps can run independently, so a model can be
trained once and reused for scoring. Small model parameters are stored in the table's metadata (`marks`).
"""

# Train/test cutoff: models are trained on data known before this date and evaluated on data from this date onward.
TRAINING_END = "2023-07-01"
