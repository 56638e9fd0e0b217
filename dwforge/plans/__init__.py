"""The jobs. Each public function takes a SparkSession and the folder holding the source tables
and returns a DataFrame; jobs that write tables also take or derive an output folder."""
