-- The mean humidity to one decimal; scaling before dividing keeps exact halves exact.
round(sum(humidity) * 10 / count(humidity)) / 10 + 0.0
