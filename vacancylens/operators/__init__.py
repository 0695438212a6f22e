"""``DataFrame -> DataFrame`` operators. None of them reads an input path or publishes output.

Most are lazy. Those that detect hot keys, rank a large group or iterate run their first steps eagerly.
"""
