"""Models and the Spark jobs that train and tune them."""
