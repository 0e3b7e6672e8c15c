-- An aggregate: the mean of `value`, rounded half away from zero to six decimals.
(sign(sum(value)) * ((2 * abs(sum(value) * 1000000)::HUGEINT + count(value)) // (2 * count(value))))::DECIMAL(28, 0)
    * 0.000001
