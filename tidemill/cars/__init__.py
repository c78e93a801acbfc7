"""A lambda architecture pipeline that predicts the model of a car.

The batch layer stores all listing facts and recomputes views from them. The speed layer scores
requests and processes new facts as they arrive. The serving layer answers queries from both, and
human reviews are fed back into the training data.
"""
