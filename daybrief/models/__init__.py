"""Models trained on the logs. Unlike most metrics, they trigger Spark jobs eagerly in order to fit."""
