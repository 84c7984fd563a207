-- A decimal number with optional sign, exponent and outer blanks; group 1 is the number.
'^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$'
