"""Column expressions for text, numbers, timestamps and report labels. All run natively in the JVM."""
