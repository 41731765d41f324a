-- The mean temperature to one decimal; scaling before dividing keeps exact halves exact.
round(sum(temperature) * 10 / count(temperature)) / 10 + 0.0
