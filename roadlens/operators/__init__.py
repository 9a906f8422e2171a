"""Table operators: cleaning, features, counting, profiling, validation and more.

Each operator takes and returns a DataFrame and only adds to the logical plan;
nothing runs until the caller asks for a result.
"""
