"""Column expressions used by the warehouse and customer builders."""
