"""Column expressions used across the operators; all stay in the JVM."""

from boxsift.functions.urls import (file_name, host, is_valid_file_name, output_path,
                                    retry_after_seconds, status_class)

__all__ = ["file_name", "host", "is_valid_file_name", "output_path",
           "retry_after_seconds", "status_class"]
