"""Column expressions. All use Spark built-ins, so they benefit from whole-stage code generation."""
