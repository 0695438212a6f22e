"""``Column -> Column`` expressions. All use Spark's built-in functions, so no Python runs per row."""
